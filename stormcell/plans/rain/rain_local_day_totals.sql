-- Sao Paulo has kept to UTC-3 since 2019.
WITH {{readings}}
SELECT
    codigo_posto,
    (hora - INTERVAL 3 HOUR)::DATE AS local_day,
    sum(chuva_mm) AS total_mm,
    max(chuva_mm) AS peak_mm,
    count(*) FILTER (chuva_mm < 20) AS hours_under_20,
    count(*) FILTER (chuva_mm >= 20 AND chuva_mm < 30) AS hours_from_20,
    count(*) FILTER (chuva_mm >= 30 AND chuva_mm < 50) AS hours_from_30,
    count(*) FILTER (chuva_mm >= 50) AS hours_from_50
FROM gauge_hours
GROUP BY ALL
