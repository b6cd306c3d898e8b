SELECT
    nullif(numero_estacao, '') AS numero_estacao,
    nullif(prestadora, '') AS prestadora,
    nullif(municipio, '') AS municipio,
    nullif(uf, '') AS uf,
    timestamp_queda,
    chuva_mm_no_momento,
    duracao_minutos,
    timestamp_queda + to_minutes(duracao_minutos) AS timestamp_fim_estimado
FROM outage_records
