-- Exact station counts, which the sketches equal as long as a group has fewer than 4,096 stations.
SELECT
    janela_inicio, janela_inicio + INTERVAL 1 HOUR AS janela_fim, municipio, uf,
    {{hourly_figures}}
FROM alarms
WHERE timestamp_evento IS NOT NULL AND length(municipio) <= 200 AND length(uf) <= 2
GROUP BY ALL
