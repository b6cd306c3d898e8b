{{readings}},
spells AS (
    SELECT
        uf, municipio, min(hora) AS spell_start, max(hora) + INTERVAL 1 HOUR AS spell_end, count(*) AS hours,
        sum(chuva_mm) AS total_mm, max(chuva_mm) AS peak_mm
    FROM (
        SELECT *, hora - to_hours(row_number() OVER (PARTITION BY uf, municipio ORDER BY hora)) AS spell
        FROM locality_hours WHERE chuva_mm >= 20
    )
    GROUP BY uf, municipio, spell
)
