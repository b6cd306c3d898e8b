-- Brute force: every station against every gauge that measured rain.
WITH {{positions}},
{{readings}},
{{bands}},
rated AS (
    SELECT
        codigo_posto, count(*) AS hours, sum(probability) AS expected_outages,
        sum(probability * (base_minutes + 25)) AS expected_minutes, max(probability) AS worst_probability
    FROM gauge_hours JOIN bands ON chuva_mm >= least_mm AND chuva_mm < below_mm
    GROUP BY ALL
),
gauges AS (
    SELECT *, d[1] AS lat, d[2] AS lon
    FROM (SELECT codigo_posto, {{degrees}} AS d FROM rain_gauges) JOIN rated USING (codigo_posto)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT
    numero_estacao, codigo_posto, CASE WHEN codigo_posto IS NOT NULL THEN {{km_from_a_to_b}} END AS distance_km,
    coalesce(hours, 0) AS hours, expected_outages, expected_minutes, worst_probability
FROM positions AS a LEFT JOIN gauges AS b ON true
QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY distance_km, codigo_posto) = 1
