-- Exact counts, which the sketches equal as long as a week has fewer than 4,096 stations.
WITH days AS (SELECT uf, timestamp_evento::DATE AS event_day, count(*) AS alarms FROM alarm_history GROUP BY ALL)
SELECT
    days.*,
    count(DISTINCT numero_estacao) FILTER (timestamp_evento::DATE = event_day) AS stations_day,
    count(DISTINCT numero_estacao) AS stations_week
FROM days JOIN alarm_history AS h
    ON h.uf IS NOT DISTINCT FROM days.uf AND timestamp_evento::DATE BETWEEN event_day - 6 AND event_day
GROUP BY ALL
