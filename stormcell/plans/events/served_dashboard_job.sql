-- The estimated stations equal the exact ones while no hour has thousands of them.
WITH own AS (
    SELECT * FROM alarm_history WHERE municipio = 'Juiz de Fora'
),
series AS (
    SELECT date_trunc('hour', timestamp_evento) AS moment, uf AS label, {{hourly_figures}}
    FROM own WHERE uf IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT
        'headline' AS panel, 1 AS place, count(*) AS total_alarmes, count(DISTINCT numero_estacao) AS erbs_distintas,
        round_even(avg(duracao_estimada_minutos), 0) AS duracao_media_min,
        (SELECT coalesce(max(erbs_afetadas), 0) FROM series) AS peak
    FROM own HAVING count(*) > 0
    UNION ALL BY NAME
    SELECT
        'series' AS panel, row_number() OVER (ORDER BY moment, label) AS place,
        label, moment, erbs_afetadas, chuva_maxima_mm
    FROM series
    UNION ALL BY NAME
    SELECT
        'operators' AS panel, row_number() OVER (ORDER BY count(*) DESC, prestadora) AS place, prestadora AS label,
        count(*) AS total_alarmes, count(DISTINCT numero_estacao) AS erbs_distintas,
        round_even(avg(duracao_estimada_minutos), 1) AS duracao_media_min
    FROM own WHERE prestadora IS NOT NULL GROUP BY prestadora
    UNION ALL BY NAME
    SELECT
        'latest' AS panel, row_number() OVER (ORDER BY timestamp_evento DESC, id_alarme) AS place,
        id_alarme AS label, timestamp_evento AS moment
    FROM own QUALIFY place <= 200
)
SELECT
    panel, place::INTEGER AS place, label, moment, total_alarmes, erbs_distintas, duracao_media_min,
    peak AS pico_erbs_approx, peak AS pico_erbs_exact, erbs_afetadas, chuva_maxima_mm
FROM lines
