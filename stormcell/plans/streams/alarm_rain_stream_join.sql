WITH {{alarms}},
{{readings}}
SELECT
    msg_partition, msg_offset, hora, nullif(chuva_mm_no_momento, 'nan'::DOUBLE) AS reported_mm,
    max(measured_mm) AS gauge_mm, count(DISTINCT codigo_posto) AS gauges
FROM alarms AS a JOIN readings AS r ON a.uf = r.uf AND upper(a.municipio) = r.municipio AND janela_inicio = hora
WHERE measured_mm IS NOT NULL
GROUP BY ALL
