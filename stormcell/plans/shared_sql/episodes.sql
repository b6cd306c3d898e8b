{{spans}},
openings AS (
    SELECT *, coalesce(span_start > max(span_end) OVER (
        PARTITION BY numero_estacao ORDER BY span_start, id_alarme ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM spans
),
episodes AS (
    SELECT numero_estacao, min(span_start) AS episode_start, max(span_end) AS episode_end, count(*) AS alarms
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY numero_estacao ORDER BY span_start) AS episode FROM openings)
    GROUP BY numero_estacao, episode
)
