{{alarms}},
screened AS (
    SELECT *, CASE
        WHEN broken THEN 'broken_body'
        WHEN id_alarme IS NULL THEN 'no_id'
        WHEN numero_estacao IS NULL THEN 'no_station'
        WHEN timestamp_evento IS NULL THEN 'no_event_time'
        WHEN length(id_alarme) > 36 OR length(numero_estacao) > 20 OR length(prestadora) > 200
            OR length(municipio) > 200 OR length(uf) > 2 OR length(tipo_alarme) > 50 THEN 'too_long'
    END AS reason
    FROM alarms
),
first_valid AS (
    SELECT * FROM screened WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_alarme ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
)
