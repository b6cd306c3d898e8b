SELECT
    prestadora,
    uf,
    count(*) AS linhas,
    count(*) FILTER (latitude = '*') AS mascaradas,
    count(*) FILTER (latitude <> '*') AS com_valor,
    count(*) FILTER (latitude IS NULL) AS sem_valor,
    mascaradas / nullif(mascaradas + com_valor, 0) AS masked_share
FROM station_register
GROUP BY prestadora, uf
