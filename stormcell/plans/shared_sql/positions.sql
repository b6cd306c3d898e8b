positions AS (
    SELECT numero_estacao, d[1] AS lat, d[2] AS lon
    FROM (SELECT numero_estacao, {{degrees}} AS d FROM station_register)
    WHERE numero_estacao IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY lat, lon) = 1
)
