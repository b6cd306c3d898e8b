WITH stored AS (
    SELECT
        numero_estacao, nullif(municipio, '') AS municipio, nullif(uf, '') AS uf,
        timestamp_queda AS timestamp_evento, duracao_minutos AS duracao_estimada_minutos
    FROM outage_records
    WHERE length(numero_estacao) BETWEEN 1 AND 20 AND timestamp_queda IS NOT NULL AND duracao_minutos IS NOT NULL
        AND (length(prestadora) > 200 OR length(municipio) > 200 OR length(uf) > 2) IS NOT TRUE
)
{{headline_figures}}
