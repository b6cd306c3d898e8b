SELECT id_alarme, numero_estacao, timestamp_evento, first_value(id_alarme) OVER (
    PARTITION BY numero_estacao, timestamp_evento, tipo_alarme ORDER BY timestamp_publicacao NULLS LAST, id_alarme
) AS original_id
FROM alarm_history
QUALIFY id_alarme <> original_id
