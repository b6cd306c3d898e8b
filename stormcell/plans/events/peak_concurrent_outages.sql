WITH {{place_downtime}},
levels AS (
    SELECT municipio, uf, instant, sum(step) OVER (PARTITION BY municipio, uf ORDER BY instant)::BIGINT AS down
    FROM (SELECT municipio, uf, unnest([down_from, down_until]) AS instant, unnest([1, -1]) AS step FROM place_downtime)
)
SELECT municipio, uf, max(down) AS peak_stations, first(instant ORDER BY down DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
