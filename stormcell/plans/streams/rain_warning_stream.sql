WITH {{rated_hours}},
{{locality_stations}}
SELECT uf, municipio, hora, chuva_mm, count(*) AS stations, sum(probability) AS expected_outages
FROM rated_hours JOIN locality_stations USING (uf, municipio)
WHERE chuva_mm >= 20
GROUP BY ALL
