WITH {{loaded_events}}
SELECT
    date_trunc('hour', timestamp_evento) AS janela_inicio, municipio, uf,
    {{hourly_figures}},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM loaded_events
WHERE municipio IS NOT NULL AND uf IS NOT NULL
GROUP BY ALL
