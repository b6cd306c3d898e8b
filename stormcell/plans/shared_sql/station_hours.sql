{{readings}},
{{locality_stations}},
alarmed AS (
    SELECT DISTINCT numero_estacao, date_trunc('hour', timestamp_evento) AS hora, true AS hit FROM alarm_history
),
station_hours AS (
    SELECT * FROM locality_hours JOIN locality_stations USING (uf, municipio)
    LEFT JOIN alarmed USING (numero_estacao, hora)
    WHERE measured_mm IS NOT NULL
)
