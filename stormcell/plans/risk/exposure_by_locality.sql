WITH {{rated_hours}},
{{locality_stations}}
SELECT
    uf, municipio, numero_estacao, count(hora) AS hours, sum(probability) AS expected_outages,
    sum(probability * (base_minutes + 25)) AS expected_minutes, max(probability) AS worst_probability
FROM locality_stations LEFT JOIN rated_hours USING (uf, municipio)
GROUP BY ALL
