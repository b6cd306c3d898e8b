SELECT numero_estacao, prestadora, municipio, uf, codigo_municipio
FROM station_register
WHERE numero_estacao IS NOT NULL AND uf = 'MG' AND upper(municipio) = 'JUIZ DE FORA'
QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY prestadora, municipio, uf, codigo_municipio) = 1
