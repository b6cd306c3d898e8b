WITH {{readings}},
{{file_readings}},
delivered AS (
    SELECT codigo_posto, hora, measured_mm FROM file_readings
    WHERE codigo_posto IS NOT NULL AND measured_mm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY codigo_posto, hora ORDER BY modified_at DESC, file_name DESC, measured_mm DESC
    ) = 1
)
SELECT
    codigo_posto,
    hora,
    coalesce(measured_mm, stored.chuva_mm) AS chuva_mm,
    CASE
        WHEN stored.chuva_mm IS NULL THEN 'inserted'
        WHEN stored.chuva_mm <> measured_mm THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM gauge_hours AS stored FULL JOIN delivered USING (codigo_posto, hora)
