WITH {{spans}},
openings AS (
    SELECT *, coalesce(span_start > max(span_end) OVER (
        PARTITION BY prestadora, numero_estacao ORDER BY span_start, id_alarme
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM spans
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY prestadora, numero_estacao ORDER BY span_start) AS episode
    FROM openings
),
lengths AS (
    SELECT prestadora, (epoch_us(max(span_end)) - epoch_us(min(span_start))) / 6e7 AS minutes
    FROM numbered GROUP BY prestadora, numero_estacao, episode
)
SELECT
    prestadora, autonomy_minutes, count(*) AS episodes,
    count(*) FILTER (minutes <= autonomy_minutes) AS episodes_bridged, sum(minutes) AS down_minutes,
    sum(least(minutes, autonomy_minutes)) AS minutes_saved, minutes_saved / down_minutes AS share_saved
FROM (SELECT *, unnest([30, 60, 120, 240, 480]) AS autonomy_minutes FROM lengths)
GROUP BY prestadora, autonomy_minutes
