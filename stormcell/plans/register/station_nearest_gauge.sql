-- Brute force: every station against every gauge.
WITH {{positions}},
gauges AS (
    SELECT codigo_posto, d[1] AS lat, d[2] AS lon
    FROM (SELECT codigo_posto, {{degrees}} AS d FROM rain_gauges)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT
    numero_estacao,
    codigo_posto,
    CASE WHEN codigo_posto IS NOT NULL THEN {{km_from_a_to_b}} END AS distance_km
FROM positions AS a LEFT JOIN gauges AS b ON true
QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY distance_km, codigo_posto) = 1
