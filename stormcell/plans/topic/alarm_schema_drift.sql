WITH {{bodies}},
members AS (
    SELECT msg_timestamp, member.key AS field_name, member.type, member.value::VARCHAR AS text
    FROM bodies, LATERAL json_each(body) AS member
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
)
SELECT
    field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(type)
        WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
        ELSE 'decimal'
    END AS json_type,
    field_name IN (
        'id_alarme', 'numero_estacao', 'prestadora', 'municipio', 'uf', 'tipo_alarme', 'timestamp_evento',
        'chuva_mm_no_momento', 'duracao_estimada_minutos', 'timestamp_publicacao'
    ) AS declared,
    count(*) AS messages,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen
FROM members
GROUP BY ALL
