WITH {{file_readings}}
SELECT
    file_name, codigo_posto, uf, municipio, hora, coalesce(measured_mm, 0) AS chuva_mm, measured_mm IS NULL AS imputed
FROM file_readings
