WITH {{readings}},
alarm_counts AS (
    SELECT uf, upper(municipio) AS municipio, date_trunc('hour', timestamp_evento) AS later, count(*) AS n
    FROM alarm_history GROUP BY 1, 2, 3
),
lagged AS (
    SELECT *, hora + to_hours(lag_hours) AS later
    FROM (SELECT *, unnest(range(7))::INTEGER AS lag_hours FROM locality_hours)
    WHERE measured_mm IS NOT NULL AND hora < '2026-02-20'
)
SELECT
    uf, municipio, lag_hours, count(*) AS hours,
    CASE WHEN count(DISTINCT measured_mm) > 1 AND count(DISTINCT coalesce(n, 0)) > 1
        THEN corr(measured_mm, coalesce(n, 0)) END AS correlation
FROM lagged LEFT JOIN alarm_counts USING (uf, municipio, later)
GROUP BY ALL
