WITH {{screened}},
repaired AS (
    SELECT
        msg_timestamp, msg_partition, msg_offset, id_alarme,
        CASE WHEN length(numero_estacao) <= 20 THEN numero_estacao ELSE try(decode(msg_key)) END AS numero_estacao,
        CASE WHEN length(prestadora) <= 200 THEN prestadora END AS prestadora,
        CASE WHEN length(municipio) <= 200 THEN municipio END AS municipio,
        CASE WHEN length(uf) <= 2 THEN uf END AS uf,
        CASE WHEN length(tipo_alarme) <= 50 THEN tipo_alarme END AS tipo_alarme,
        timestamp_evento
    FROM screened JOIN (SELECT msg_partition, msg_offset, msg_key FROM alarm_messages) USING (msg_partition, msg_offset)
    WHERE reason IS NOT NULL
)
SELECT * EXCLUDE (msg_timestamp, valid), CASE
    WHEN NOT valid THEN 'unrepairable'
    WHEN id_alarme IN (SELECT id_alarme FROM alarm_history UNION SELECT id_alarme FROM first_valid) THEN 'duplicate'
    WHEN row_number() OVER (PARTITION BY id_alarme, valid ORDER BY msg_timestamp, msg_partition, msg_offset) > 1
        THEN 'duplicate'
    ELSE 'recovered'
END AS outcome
FROM (
    SELECT
        *,
        (length(id_alarme) <= 36 AND length(numero_estacao) <= 20 AND timestamp_evento IS NOT NULL) IS TRUE AS valid
    FROM repaired
)
