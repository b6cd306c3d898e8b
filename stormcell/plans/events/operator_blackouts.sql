-- Brute force: a blackout begins with one station's episode and lasts until the first of all running ones ends.
WITH {{episodes}},
fleets AS (
    SELECT *, count(*) OVER (PARTITION BY uf, municipio, prestadora) AS stations
    FROM (SELECT DISTINCT uf, upper(municipio) AS municipio, prestadora, numero_estacao FROM station_register)
    WHERE COLUMNS(*) IS NOT NULL
),
outages AS (SELECT * FROM fleets JOIN episodes USING (numero_estacao))
SELECT
    uf, municipio, prestadora, stations, blackout_start, min(episode_end) AS blackout_end,
    (epoch_us(min(episode_end)) - epoch_us(blackout_start)) / 6e7 AS down_minutes
FROM (SELECT DISTINCT uf, municipio, prestadora, episode_start AS blackout_start FROM outages)
JOIN outages USING (uf, municipio, prestadora)
WHERE episode_start <= blackout_start AND blackout_start < episode_end
GROUP BY uf, municipio, prestadora, stations, blackout_start
HAVING count(*) = stations
