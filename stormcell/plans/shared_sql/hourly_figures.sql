count(DISTINCT numero_estacao) AS erbs_afetadas,
    count(id_alarme) AS total_alarmes,
    avg(duracao_estimada_minutos) AS duracao_media_minutos,
    max(chuva_mm_no_momento) FILTER (NOT isnan(chuva_mm_no_momento)) AS chuva_maxima_mm
