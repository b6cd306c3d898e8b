SELECT
    id_alarme, row_number() OVER (PARTITION BY municipio ORDER BY timestamp_evento DESC, id_alarme)::INTEGER AS place,
    numero_estacao, prestadora, municipio, uf, timestamp_evento, timestamp_fim_estimado, chuva_mm_no_momento,
    duracao_estimada_minutos
FROM alarm_history
WHERE municipio IS NOT NULL
QUALIFY place <= 200
