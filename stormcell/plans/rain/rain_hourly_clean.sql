WITH {{readings}}
SELECT
    codigo_posto, hora, coalesce(max(measured_mm), 0) AS chuva_mm, count(measured_mm) = 0 AS imputed,
    count(*) AS readings
FROM readings
GROUP BY codigo_posto, hora
