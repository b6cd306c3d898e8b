{{positions}},
-- Brute force: every link, then every station that each one can reach. 50 m is less than 0.001 degrees north.
links AS (
    SELECT a.numero_estacao, b.numero_estacao AS other
    FROM positions AS a JOIN positions AS b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE {{km_from_a_to_b}} <= 0.05
),
reachable (numero_estacao, other) AS (
    SELECT * FROM links
    UNION
    SELECT reachable.numero_estacao, links.other FROM reachable JOIN links ON reachable.other = links.numero_estacao
),
sites AS (
    SELECT numero_estacao, min(other) AS site_id, count(*) AS site_stations FROM reachable GROUP BY numero_estacao
)
