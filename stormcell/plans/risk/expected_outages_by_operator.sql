WITH {{rated_hours}},
listed AS (
    SELECT DISTINCT uf, upper(municipio) AS municipio, prestadora, numero_estacao FROM station_register
    WHERE prestadora IS NOT NULL AND numero_estacao IS NOT NULL
)
SELECT
    uf, prestadora, hora, count(*) AS stations, count(*) FILTER (chuva_mm >= 20) AS stations_at_risk,
    sum(probability) AS expected_outages
FROM listed JOIN rated_hours USING (uf, municipio)
GROUP BY ALL
