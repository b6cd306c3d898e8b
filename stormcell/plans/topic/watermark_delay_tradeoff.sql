WITH {{alarms}},
arrivals AS (
    SELECT janela_inicio, municipio, uf, max(timestamp_evento) OVER (
        ORDER BY msg_timestamp, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM alarms WHERE timestamp_evento IS NOT NULL
)
SELECT
    delay_minutes,
    (SELECT count(*) FROM arrivals) AS alarms,
    count(janela_inicio) AS late_alarms,
    count(DISTINCT (janela_inicio, municipio, uf)) FILTER (janela_inicio IS NOT NULL) AS groups_hit
FROM (SELECT unnest([0, 30, 60, 120, 360, 1440]) AS delay_minutes)
LEFT JOIN arrivals ON janela_inicio + INTERVAL 1 HOUR <= newest_before - to_minutes(delay_minutes)
GROUP BY delay_minutes
