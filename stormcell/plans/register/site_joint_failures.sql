WITH RECURSIVE {{sites}},
site_hours AS (
    SELECT site_id, count(DISTINCT numero_estacao) AS alarmed
    FROM sites JOIN alarm_history USING (numero_estacao)
    GROUP BY site_id, date_trunc('hour', timestamp_evento)
)
SELECT
    site_id, site_stations, count(alarmed) AS hours_any, count(*) FILTER (alarmed > 1) AS hours_several,
    count(*) FILTER (alarmed = site_stations) AS hours_all, hours_several / nullif(hours_any, 0) AS joint_share
FROM (SELECT DISTINCT site_id, site_stations FROM sites WHERE site_stations > 1) LEFT JOIN site_hours USING (site_id)
GROUP BY site_id, site_stations
