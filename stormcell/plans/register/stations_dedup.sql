SELECT
    numero_estacao, prestadora, municipio, uf, codigo_municipio,
    count(*) OVER (PARTITION BY numero_estacao) AS register_rows
FROM station_register
WHERE numero_estacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY prestadora, municipio, uf, codigo_municipio) = 1
