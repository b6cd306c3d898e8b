WITH {{register_records}},
{{file_readings}},
{{bands}},
stations AS (
    SELECT numero_estacao, prestadora, municipio, uf FROM register_records
    WHERE numero_estacao IS NOT NULL AND uf = 'MG' AND upper(municipio) = 'JUIZ DE FORA'
    QUALIFY row_number() OVER (PARTITION BY numero_estacao ORDER BY prestadora, municipio) = 1
),
hours AS (
    SELECT uf, hora, max(coalesce(measured_mm, 0)) AS chuva_mm FROM file_readings
    WHERE upper(municipio) = 'JUIZ DE FORA' AND hora BETWEEN '2026-02-21' AND '2026-02-25'
    GROUP BY ALL
),
pairs AS (
    SELECT *, md5('42|' || numero_estacao || '|' || strftime(hora, '%Y-%m-%d %H')) AS digest
    FROM stations JOIN hours USING (uf) JOIN bands ON chuva_mm >= least_mm AND chuva_mm < below_mm
)
SELECT
    numero_estacao, prestadora, municipio, uf, hora AS timestamp_queda, chuva_mm AS chuva_mm_no_momento,
    (base_minutes + ('0x' || digest[9:16])::BIGINT % 71 - 10)::INTEGER AS duracao_minutos,
    hora + to_minutes(duracao_minutos) AS timestamp_fim_estimado
FROM pairs
WHERE ('0x' || digest[:8])::BIGINT / 2 ** 32 < probability
