WITH {{alarms}},
steps AS (
    SELECT numero_estacao, timestamp_evento, timestamp_evento > INTERVAL 30 MINUTE + lag(timestamp_evento) OVER (
        PARTITION BY numero_estacao ORDER BY timestamp_evento
    ) AS opens
    FROM alarms WHERE numero_estacao IS NOT NULL AND timestamp_evento IS NOT NULL
)
SELECT numero_estacao, min(timestamp_evento) AS first_event, max(timestamp_evento) AS last_event, count(*) AS messages
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY numero_estacao ORDER BY timestamp_evento) AS burst FROM steps
)
GROUP BY numero_estacao, burst
HAVING count(*) >= 3
