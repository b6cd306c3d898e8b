WITH figures AS (
    SELECT
        municipio, prestadora, count(*) AS total_alarmes, count(DISTINCT numero_estacao) AS erbs_distintas,
        round_even(10 * sum(duracao_estimada_minutos) / count(duracao_estimada_minutos), 0) / 10 AS duracao_media_min
    FROM alarm_history
    WHERE municipio IS NOT NULL AND prestadora IS NOT NULL
    GROUP BY ALL
)
SELECT
    municipio, prestadora,
    row_number() OVER (PARTITION BY municipio ORDER BY total_alarmes DESC, prestadora)::INTEGER AS place,
    total_alarmes, erbs_distintas, duracao_media_min
FROM figures
