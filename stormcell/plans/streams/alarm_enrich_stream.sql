WITH {{alarms}},
stations AS (
    SELECT * FROM station_register
    QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY prestadora, municipio, uf, codigo_municipio) = 1
)
SELECT
    msg_partition, msg_offset, id_alarme, a.numero_estacao, s.prestadora AS register_prestadora,
    s.municipio AS register_municipio, s.uf AS register_uf, s.codigo_municipio AS register_codigo_municipio,
    CASE
        WHEN s.numero_estacao IS NULL THEN 'unknown'
        WHEN a.prestadora IS NOT DISTINCT FROM s.prestadora AND a.uf IS NOT DISTINCT FROM s.uf
            AND upper(a.municipio) IS NOT DISTINCT FROM upper(s.municipio) THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM alarms AS a LEFT JOIN stations AS s ON a.numero_estacao = s.numero_estacao
WHERE a.numero_estacao IS NOT NULL
