WITH {{alarms}}
SELECT
    id_alarme, count(*) AS deliveries, count(DISTINCT msg_value) AS distinct_bodies,
    min(msg_timestamp) AS first_arrival, max(msg_timestamp) AS last_arrival
FROM alarms
WHERE id_alarme IS NOT NULL
GROUP BY id_alarme
HAVING count(*) > 1
