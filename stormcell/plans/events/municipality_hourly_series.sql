WITH axis AS (
    SELECT municipio, unnest(range(TIMESTAMP '2026-02-01', TIMESTAMP '2026-02-21', INTERVAL 1 HOUR)) AS janela_inicio
    FROM (SELECT DISTINCT municipio FROM alarm_history WHERE municipio IS NOT NULL)
)
SELECT
    municipio, janela_inicio, count(DISTINCT numero_estacao) AS erbs_afetadas,
    max(chuva_mm_no_momento) FILTER (NOT isnan(chuva_mm_no_momento)) AS chuva_maxima_mm
FROM axis
LEFT JOIN (SELECT *, date_trunc('hour', timestamp_evento) AS janela_inicio FROM alarm_history)
USING (municipio, janela_inicio)
GROUP BY ALL
