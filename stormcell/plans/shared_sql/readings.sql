parsed_readings AS (
    SELECT
        codigo_posto, uf, upper(municipio) AS municipio,
        {{hour_and_rain}}
    FROM rain_readings
),
readings AS (SELECT * FROM parsed_readings WHERE hora IS NOT NULL),
gauge_hours AS (
    SELECT codigo_posto, hora, max(measured_mm) AS chuva_mm FROM readings WHERE measured_mm IS NOT NULL GROUP BY ALL
),
locality_hours AS (
    SELECT uf, municipio, hora, max(coalesce(measured_mm, 0)) AS chuva_mm, max(measured_mm) AS measured_mm
    FROM readings WHERE uf IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL
)
