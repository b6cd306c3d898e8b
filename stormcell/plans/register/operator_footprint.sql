WITH listed AS (
    SELECT * FROM station_register
    WHERE codigo_municipio IS NOT NULL AND prestadora IS NOT NULL AND numero_estacao IS NOT NULL
)
SELECT *, stations / municipality_stations AS share
FROM (SELECT codigo_municipio, prestadora, count(DISTINCT numero_estacao) AS stations FROM listed GROUP BY ALL)
JOIN (
    SELECT
        codigo_municipio,
        count(DISTINCT numero_estacao) AS municipality_stations,
        count(DISTINCT prestadora) AS operators
    FROM listed GROUP BY ALL
) USING (codigo_municipio)
