WITH {{readings}},
axis AS (
    SELECT
        codigo_posto, uf, upper(municipio) AS municipio,
        unnest(range(TIMESTAMP '2026-02-01', TIMESTAMP '2026-03-01', INTERVAL 1 HOUR)) AS hora
    FROM rain_gauges
),
measured AS (SELECT * FROM axis JOIN gauge_hours USING (codigo_posto, hora)),
options AS (
    SELECT
        a.codigo_posto, a.hora, if(p.hora = a.hora, p.chuva_mm, NULL) AS own,
        (SELECT avg(chuva_mm) FROM measured AS m WHERE m.uf = a.uf AND m.municipio = a.municipio AND m.hora = a.hora)
            AS nearby,
        CASE WHEN n.hora <= p.hora + INTERVAL 4 HOUR
            THEN p.chuva_mm + (n.chuva_mm - p.chuva_mm) * epoch(a.hora - p.hora) / epoch(n.hora - p.hora) END AS bridged
    FROM axis AS a
    ASOF LEFT JOIN measured AS p ON p.codigo_posto = a.codigo_posto AND a.hora >= p.hora
    ASOF LEFT JOIN measured AS n ON n.codigo_posto = a.codigo_posto AND a.hora < n.hora
)
SELECT
    codigo_posto, hora, coalesce(own, nearby, bridged) AS chuva_mm,
    CASE
        WHEN own IS NOT NULL THEN 'measured'
        WHEN nearby IS NOT NULL THEN 'locality'
        WHEN bridged IS NOT NULL THEN 'interpolated'
        ELSE 'unknown'
    END AS source
FROM options
