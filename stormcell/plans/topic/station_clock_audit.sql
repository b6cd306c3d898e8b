WITH {{alarms}},
judged AS (
    SELECT
        *, timestamp_evento > msg_timestamp + INTERVAL 60 SECOND AS is_ahead,
        timestamp_evento < msg_timestamp - INTERVAL 365 DAY AS is_reset
    FROM alarms WHERE numero_estacao IS NOT NULL AND timestamp_evento IS NOT NULL
)
SELECT
    numero_estacao, count(*) AS messages, count(*) FILTER (is_ahead) AS ahead, count(*) FILTER (is_reset) AS reset,
    max(epoch_us(timestamp_evento) - epoch_us(msg_timestamp)) FILTER (is_ahead) / 1e6 AS max_ahead_seconds,
    max(msg_timestamp) FILTER (is_ahead OR is_reset) AS last_faulty_arrival
FROM judged
GROUP BY ALL
HAVING bool_or(is_ahead OR is_reset)
