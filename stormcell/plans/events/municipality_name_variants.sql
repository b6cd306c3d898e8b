WITH spellings AS (
    SELECT *, strip_accents(lower(trim(regexp_replace(municipio, '\s+', ' ', 'g')))) AS name, count(*) AS uses
    FROM (
        SELECT uf, municipio, true AS registered FROM station_register
        UNION ALL SELECT uf, municipio, false FROM alarm_history
    )
    WHERE uf IS NOT NULL AND municipio IS NOT NULL
    GROUP BY ALL
),
standards AS (
    SELECT uf, name, first(municipio ORDER BY uses DESC, municipio) AS standard_name
    FROM spellings WHERE registered GROUP BY ALL
)
SELECT
    uf, municipio, uses AS alarms, standard_name,
    CASE WHEN standard_name IS NULL THEN 'unknown' WHEN standard_name = municipio THEN 'standard' ELSE 'variant' END
        AS status
FROM spellings LEFT JOIN standards USING (uf, name)
WHERE NOT registered
