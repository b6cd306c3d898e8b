WITH {{alarms}},
{{locality_stations}},
sized AS (SELECT *, count(*) OVER (PARTITION BY uf, municipio) AS stations FROM locality_stations)
SELECT sized.uf, sized.municipio, janela_inicio, stations, count(DISTINCT numero_estacao) AS affected
FROM alarms JOIN sized USING (numero_estacao)
WHERE timestamp_evento IS NOT NULL
GROUP BY ALL
HAVING affected >= 3 AND affected * 10 >= stations * 3
