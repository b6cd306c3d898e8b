WITH {{readings}},
calendar AS (
    SELECT codigo_posto, unnest(range(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 HOUR)) AS hora
    FROM (SELECT codigo_posto FROM rain_gauges UNION SELECT codigo_posto FROM rain_readings)
),
seen AS (SELECT codigo_posto, hora, count(measured_mm) > 0 AS measured FROM readings GROUP BY codigo_posto, hora),
hours AS (
    SELECT *, count(*) FILTER (measured) OVER (PARTITION BY codigo_posto ORDER BY hora) AS run
    FROM calendar LEFT JOIN seen USING (codigo_posto, hora)
)
SELECT
    codigo_posto,
    count(*) FILTER (measured) AS measured_hours,
    count(*) FILTER (NOT measured) AS blank_hours,
    count(*) FILTER (measured IS NULL) AS absent_hours,
    max(gap) AS longest_gap_hours
FROM (SELECT *, count(*) FILTER (measured IS NOT TRUE) OVER (PARTITION BY codigo_posto, run) AS gap FROM hours)
GROUP BY codigo_posto
