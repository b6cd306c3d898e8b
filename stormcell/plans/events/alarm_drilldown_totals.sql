WITH levels AS (
    SELECT 'country' AS level, * REPLACE (NULL::VARCHAR AS uf, NULL::VARCHAR AS municipio) FROM alarm_history
    UNION ALL SELECT 'state', * REPLACE (NULL AS municipio) FROM alarm_history
    UNION ALL SELECT 'municipality', * FROM alarm_history
)
SELECT
    timestamp_evento::DATE AS event_day, level, uf, municipio, count(*) AS total_alarmes,
    count(DISTINCT numero_estacao) AS erbs_distintas, avg(duracao_estimada_minutos) AS duracao_media_minutos
FROM levels
GROUP BY ALL
