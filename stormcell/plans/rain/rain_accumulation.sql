WITH {{readings}}
SELECT
    *,
    sum(chuva_mm) OVER (gauge RANGE INTERVAL 2 HOUR PRECEDING) AS mm_3h,
    sum(chuva_mm) OVER (gauge RANGE INTERVAL 23 HOUR PRECEDING) AS mm_24h,
    sum(chuva_mm) OVER (gauge RANGE INTERVAL 71 HOUR PRECEDING) AS mm_72h,
    count(*) OVER (gauge RANGE INTERVAL 23 HOUR PRECEDING) AS measured_24h
FROM gauge_hours
WINDOW gauge AS (PARTITION BY codigo_posto ORDER BY hora)
