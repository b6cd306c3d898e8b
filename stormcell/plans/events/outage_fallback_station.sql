-- Brute force: every alarm against every station of its operator.
WITH {{positions}},
{{spans}},
stations AS (
    SELECT * FROM positions
    JOIN (SELECT numero_estacao, min(prestadora) AS prestadora FROM station_register GROUP BY ALL)
        USING (numero_estacao)
    WHERE prestadora IS NOT NULL
),
outages AS (
    SELECT id_alarme, span_start AS instant, stations.* FROM spans JOIN stations USING (numero_estacao)
),
nearest AS (
    SELECT a.id_alarme, b.numero_estacao AS fallback_estacao, {{km_from_a_to_b}} AS distance_km
    FROM outages AS a JOIN stations AS b USING (prestadora)
    ANTI JOIN spans AS down
        ON down.numero_estacao = b.numero_estacao AND down.span_start <= a.instant AND a.instant < down.span_end
    QUALIFY row_number() OVER (PARTITION BY a.id_alarme ORDER BY distance_km, fallback_estacao) = 1
)
SELECT id_alarme, numero_estacao, prestadora, fallback_estacao, distance_km
FROM outages LEFT JOIN nearest USING (id_alarme)
