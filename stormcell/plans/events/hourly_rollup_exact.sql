SELECT
    janela_inicio, janela_inicio + INTERVAL 1 HOUR AS janela_fim, municipio, uf,
    {{hourly_figures}}
FROM (SELECT *, date_trunc('hour', timestamp_evento) AS janela_inicio FROM alarm_history)
GROUP BY ALL
