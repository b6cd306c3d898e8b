{{bodies}},
fields AS (
    SELECT
        *,
        [
            try_cast(nullif(regexp_extract(t, '^\d{4}-\d\d-\d\d([T ][\d:.]+)?'), '') AS TIMESTAMP)
            - to_minutes(coalesce(
                60 * try_cast(regexp_extract(t, '([+-]\d\d):\d\d$', 1) AS INTEGER)
                + try_cast(regexp_replace(t, '.*([+-])\d\d:(\d\d)$', '\1\2') AS INTEGER), 0))
            FOR t IN [body ->> 'timestamp_evento', body ->> 'timestamp_publicacao']
        ] AS times,
        CASE WHEN json_type(body, 'duracao_estimada_minutos') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'duracao_estimada_minutos' AS INTEGER) END AS duration
    FROM bodies
),
alarms AS (
    SELECT
        msg_timestamp, msg_partition, msg_offset, msg_value, body IS NULL AS broken,
        body ->> 'id_alarme' AS id_alarme,
        body ->> 'numero_estacao' AS numero_estacao,
        body ->> 'prestadora' AS prestadora,
        body ->> 'municipio' AS municipio,
        body ->> 'uf' AS uf,
        body ->> 'tipo_alarme' AS tipo_alarme,
        times[1] AS timestamp_evento,
        times[1] + to_minutes(duration) AS timestamp_fim_estimado,
        CASE WHEN json_type(body, 'chuva_mm_no_momento') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> 'chuva_mm_no_momento')::DOUBLE END AS chuva_mm_no_momento,
        duration AS duracao_estimada_minutos,
        times[2] AS timestamp_publicacao,
        date_trunc('hour', times[1]) AS janela_inicio
    FROM fields
)
