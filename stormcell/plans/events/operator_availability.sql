WITH {{episodes}},
downtime AS (
    SELECT numero_estacao, sum(greatest(
        epoch_us(least(episode_end, TIMESTAMP '2026-02-21'))
        - epoch_us(greatest(episode_start, TIMESTAMP '2026-02-01')),
        0
    )) / 6e7 AS minutes
    FROM episodes GROUP BY numero_estacao
)
SELECT
    prestadora, uf, count(*) AS stations, count(*) FILTER (minutes > 0) AS stations_hit,
    coalesce(sum(minutes), 0) AS down_minutes, 1 - down_minutes / (stations * 28800) AS availability
FROM (SELECT DISTINCT prestadora, uf, numero_estacao FROM station_register WHERE numero_estacao IS NOT NULL)
LEFT JOIN downtime USING (numero_estacao)
GROUP BY prestadora, uf
