WITH {{bands}},
durations AS (
    SELECT
        prestadora, duracao_estimada_minutos AS duration,
        if(NOT isnan(chuva_mm_no_momento), chuva_mm_no_momento, 0) AS chuva_mm
    FROM alarm_history WHERE duration IS NOT NULL
)
SELECT
    prestadora,
    band_from_mm,
    count(*) AS alarms,
    avg(duration) AS mean_minutes,
    count(*) FILTER (duration < base_minutes - 10) AS shorter,
    count(*) FILTER (duration BETWEEN base_minutes - 10 AND base_minutes + 60) AS in_range,
    count(*) FILTER (duration > base_minutes + 60) AS longer
FROM durations JOIN bands ON chuva_mm >= least_mm AND chuva_mm < below_mm
GROUP BY ALL
