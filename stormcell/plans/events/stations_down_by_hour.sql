WITH {{place_downtime}},
hours AS (
    SELECT *, unnest(range(date_trunc('hour', down_from), down_until, INTERVAL 1 HOUR)) AS janela_inicio
    FROM place_downtime
)
SELECT
    municipio, uf, janela_inicio, count(DISTINCT numero_estacao) AS stations_down,
    sum(
        epoch_us(least(down_until, janela_inicio + INTERVAL 1 HOUR)) - epoch_us(greatest(down_from, janela_inicio))
    ) / 6e7 AS down_minutes
FROM hours
GROUP BY ALL
