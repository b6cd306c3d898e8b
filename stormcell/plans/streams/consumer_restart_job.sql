WITH {{screened}},
served AS (
{{served_rollup}}
)
SELECT janela_inicio, municipio, uf, total_alarmes, count(id_alarme) AS stored_events
FROM served LEFT JOIN first_valid USING (janela_inicio, municipio, uf)
GROUP BY ALL
