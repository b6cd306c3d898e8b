WITH {{loaded_events}}
SELECT
    timestamp_evento::DATE AS event_day, count(*) AS alarms, count(*) FILTER (is_new) AS added,
    count(DISTINCT numero_estacao) AS stations, min(timestamp_evento) AS first_event,
    max(timestamp_evento) AS last_event
FROM loaded_events
GROUP BY ALL
