spans AS (
    SELECT
        id_alarme, numero_estacao, prestadora, municipio, uf, timestamp_evento AS span_start,
        timestamp_evento + to_minutes(duracao_estimada_minutos) AS span_end
    FROM alarm_history WHERE duracao_estimada_minutos > 0
)
