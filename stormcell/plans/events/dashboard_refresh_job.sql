WITH stored AS (SELECT * FROM alarm_history)
{{headline_figures}}
