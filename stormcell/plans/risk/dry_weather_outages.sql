WITH {{station_hours}},
mass_outages AS (
    SELECT uf, municipio, hora, count(*) AS stations, count(hit) AS affected
    FROM station_hours GROUP BY ALL HAVING affected >= 3 AND affected * 10 >= stations * 3
)
SELECT uf, municipio, outage.hora, stations, affected, max(measured_mm) AS peak_mm
FROM mass_outages AS outage JOIN locality_hours AS rain USING (uf, municipio)
WHERE rain.hora BETWEEN outage.hora - INTERVAL 2 HOUR AND outage.hora
GROUP BY ALL
HAVING count(measured_mm) = 3 AND peak_mm < 20
