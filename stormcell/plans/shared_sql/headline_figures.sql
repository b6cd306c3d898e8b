SELECT
    municipio,
    count(*) AS total_alarmes,
    count(DISTINCT numero_estacao) AS erbs_distintas,
    round_even(avg(duracao_estimada_minutos), 0)::BIGINT AS duracao_media_min,
    coalesce(max(stations_in_hour) FILTER (uf IS NOT NULL), 0) AS pico_erbs
FROM (
    SELECT *, count(DISTINCT numero_estacao) OVER (
        PARTITION BY municipio, uf, date_trunc('hour', timestamp_evento)
    ) AS stations_in_hour
    FROM stored
)
WHERE municipio IS NOT NULL
GROUP BY municipio
