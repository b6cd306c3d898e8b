WITH {{alarms}},
firsts AS (
    SELECT * FROM alarms WHERE id_alarme IS NOT NULL AND timestamp_evento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alarme ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
)
SELECT
    janela_inicio, municipio, uf, count(*) AS total_alarmes, avg(duracao_estimada_minutos) AS duracao_media_minutos,
    max(chuva_mm_no_momento) FILTER (NOT isnan(chuva_mm_no_momento)) AS chuva_maxima_mm
FROM firsts
GROUP BY ALL
