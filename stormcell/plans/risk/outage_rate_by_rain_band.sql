WITH {{station_hours}},
{{bands}}
SELECT
    band_from_mm, probability AS rule_probability, count(*) AS station_hours, count(hit) AS hit_hours,
    count(hit) / count(*) AS observed_rate
FROM station_hours JOIN bands ON measured_mm >= least_mm AND measured_mm < below_mm
WHERE hora < '2026-02-20'
GROUP BY ALL
