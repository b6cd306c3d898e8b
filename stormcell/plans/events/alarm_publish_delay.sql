WITH delays AS (
    SELECT
        prestadora, timestamp_publicacao::DATE AS publish_day,
        (epoch_us(timestamp_publicacao) - epoch_us(timestamp_evento)) / 1e6 AS seconds
    FROM alarm_history WHERE timestamp_publicacao IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER (grp ORDER BY seconds) AS not_above, count(*) OVER grp AS n
    FROM delays WINDOW grp AS (PARTITION BY prestadora, publish_day)
)
SELECT
    prestadora,
    publish_day,
    count(*) AS alarms,
    count(*) FILTER (seconds < 0) AS early,
    count(*) FILTER (seconds > 7200) AS over_2h,
    min(seconds) FILTER (100 * not_above >= 50 * n) AS median_seconds,
    min(seconds) FILTER (100 * not_above >= 95 * n) AS p95_seconds,
    max(seconds) AS max_seconds
FROM ranked
GROUP BY ALL
