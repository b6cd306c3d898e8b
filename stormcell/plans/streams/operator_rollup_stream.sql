-- Exact station counts, which the sketches equal as long as a group has fewer than 4,096 stations.
WITH {{alarms}}
SELECT
    janela_inicio, municipio, uf, prestadora,
    {{hourly_figures}}
FROM alarms
WHERE timestamp_evento IS NOT NULL AND tipo_alarme = 'FALTA_ENERGIA'
GROUP BY ALL
