WITH {{alarms}}
SELECT
    numero_estacao, count(*) OVER (PARTITION BY numero_estacao) AS messages,
    id_alarme, tipo_alarme, timestamp_evento, timestamp_fim_estimado
FROM alarms
WHERE numero_estacao IS NOT NULL AND timestamp_evento IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY numero_estacao ORDER BY timestamp_evento DESC, msg_timestamp DESC, msg_partition DESC, msg_offset DESC
) = 1
