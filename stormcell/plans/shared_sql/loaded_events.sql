{{screened}},
loaded_events AS (
    SELECT * EXCLUDE (inserido_em), false AS is_new FROM alarm_history
    UNION ALL
    SELECT
        id_alarme, numero_estacao, prestadora, municipio, uf, tipo_alarme, timestamp_evento,
        timestamp_fim_estimado, chuva_mm_no_momento, duracao_estimada_minutos, timestamp_publicacao, true
    FROM first_valid ANTI JOIN alarm_history USING (id_alarme)
)
