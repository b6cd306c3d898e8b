-- The isotonic fit at a point is the greatest, over starts up to it, of the least rate of a run that covers it.
WITH {{station_hours}},
points AS (
    SELECT floor(measured_mm)::BIGINT AS rain_mm, count(*) AS station_hours, count(hit) AS hit_hours
    FROM station_hours WHERE hora < '2026-02-20' GROUP BY ALL
),
runs AS (
    SELECT
        a.rain_mm AS start_mm, b.rain_mm, sum(b.hit_hours) OVER run / sum(b.station_hours) OVER run AS rate
    FROM points AS a JOIN points AS b ON b.rain_mm >= a.rain_mm
    WINDOW run AS (PARTITION BY a.rain_mm ORDER BY b.rain_mm)
),
least_rates AS (SELECT rain_mm, min(rate) OVER (PARTITION BY start_mm ORDER BY rain_mm DESC) AS rate FROM runs)
SELECT rain_mm, station_hours, hit_hours, max(rate) AS probability
FROM points JOIN least_rates USING (rain_mm)
GROUP BY ALL
