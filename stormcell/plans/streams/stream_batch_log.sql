WITH {{alarms}},
dated AS (
    SELECT
        *, msg_timestamp::DATE AS batch_day,
        CASE WHEN janela_inicio IS NOT NULL THEN (janela_inicio, municipio, uf) END AS grp,
        min(msg_timestamp::DATE) OVER (PARTITION BY janela_inicio, municipio, uf) AS first_day
    FROM alarms
)
SELECT
    batch_day,
    count(*) AS input_rows,
    count(*) - count(timestamp_evento) AS untimed_rows,
    count(DISTINCT grp) AS groups_touched,
    sum(count(DISTINCT grp) FILTER (first_day = batch_day)) OVER (ORDER BY batch_day)::BIGINT AS groups_total,
    max(max(timestamp_evento)) OVER (ORDER BY batch_day) - INTERVAL 2 HOUR AS watermark_after
FROM dated
GROUP BY batch_day
