WITH counts AS (
    SELECT numero_estacao, column_name, value, count(*) AS n
    FROM station_register UNPIVOT (value FOR column_name IN (prestadora, municipio, uf, codigo_municipio))
    WHERE numero_estacao IS NOT NULL
    GROUP BY ALL
)
SELECT
    numero_estacao,
    column_name,
    count(*) AS variants,
    first(value ORDER BY n DESC, value) AS top_value,
    (sum(n) - max(n))::BIGINT AS other_rows
FROM counts
GROUP BY ALL
HAVING count(*) > 1
