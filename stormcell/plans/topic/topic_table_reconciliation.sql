WITH {{alarms}},
sent AS (
    SELECT * FROM alarms WHERE id_alarme IS NOT NULL AND timestamp_evento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_alarme ORDER BY msg_timestamp, msg_partition, msg_offset) = 1
)
SELECT
    coalesce(h.timestamp_evento, s.timestamp_evento)::DATE AS event_day,
    CASE
        WHEN h.id_alarme IS NULL THEN 'topic_only'
        WHEN s.id_alarme IS NULL THEN 'table_only'
        WHEN h.numero_estacao IS NOT DISTINCT FROM s.numero_estacao
            AND h.prestadora IS NOT DISTINCT FROM s.prestadora
            AND h.municipio IS NOT DISTINCT FROM s.municipio
            AND h.uf IS NOT DISTINCT FROM s.uf
            AND h.tipo_alarme IS NOT DISTINCT FROM s.tipo_alarme
            AND h.timestamp_evento = s.timestamp_evento
            AND h.duracao_estimada_minutos IS NOT DISTINCT FROM s.duracao_estimada_minutos THEN 'same'
        ELSE 'differs'
    END AS status,
    count(*) AS alarms
FROM sent AS s FULL JOIN alarm_history AS h ON s.id_alarme = h.id_alarme
GROUP BY ALL
