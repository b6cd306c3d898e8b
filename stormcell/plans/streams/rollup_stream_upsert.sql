-- Exact station counts, which the sketches equal as long as a group has fewer than 4,096 stations.
WITH {{watermarked}}
SELECT
    janela_inicio, municipio, uf,
    {{hourly_figures}}
FROM watermarked
WHERE NOT late
GROUP BY ALL
