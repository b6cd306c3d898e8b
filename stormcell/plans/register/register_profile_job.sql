WITH {{register_records}},
ranked AS (
    SELECT
        section, row_number() OVER (PARTITION BY section ORDER BY amount DESC, label NULLS LAST) AS place,
        label, amount
    FROM (
        SELECT 'prestadora' AS section, prestadora AS label, count(*) AS amount FROM register_records GROUP BY ALL
        UNION ALL
        SELECT 'uf', uf, count(*) FROM register_records GROUP BY ALL
    )
)
SELECT section, place::INTEGER AS place, label, amount FROM ranked WHERE place <= if(section = 'uf', 30, 15)
UNION ALL SELECT 'total', 1, 'linhas', count(*) FROM register_records
UNION ALL SELECT 'total', 2, 'mascaradas', count(*) FROM register_records WHERE latitude = '*'
UNION ALL SELECT 'total', 3, 'com_valor', count(*) FROM register_records WHERE latitude <> '*'
UNION ALL SELECT 'total', 4, 'estacoes_distintas', count(DISTINCT numero_estacao) FROM register_records
UNION ALL SELECT 'total', 5, 'municipios_distintos', count(DISTINCT codigo_municipio) FROM register_records
