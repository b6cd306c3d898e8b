WITH gaps AS (
    SELECT *, epoch_us(timestamp_evento) - lag(epoch_us(timestamp_evento)) OVER (
        PARTITION BY uf, numero_estacao ORDER BY timestamp_evento
    ) AS micros
    FROM alarm_history WHERE uf IS NOT NULL
)
SELECT
    uf, numero_estacao, row_number() OVER (PARTITION BY uf ORDER BY count(*) DESC, numero_estacao)::INTEGER AS place,
    count(*) AS alarms, count(DISTINCT timestamp_evento::DATE) AS days_hit, median(micros / 6e7) AS median_gap_minutes
FROM gaps
GROUP BY uf, numero_estacao
QUALIFY place <= 10
