WITH {{alarms}},
setbacks AS (
    SELECT numero_estacao, msg_partition, epoch_us(max(timestamp_evento) OVER (
        PARTITION BY numero_estacao, msg_partition ORDER BY msg_offset
    )) - epoch_us(timestamp_evento) AS micros
    FROM alarms WHERE numero_estacao IS NOT NULL AND timestamp_evento IS NOT NULL
)
SELECT
    numero_estacao, count(*) AS messages, count(DISTINCT msg_partition) AS partitions_used,
    count(*) FILTER (micros > 0) AS out_of_order, max(micros) / 1e6 AS max_setback_seconds
FROM setbacks
GROUP BY numero_estacao
