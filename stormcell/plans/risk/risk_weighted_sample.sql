WITH {{rated_hours}},
{{locality_stations}},
pairs AS (
    SELECT *, md5('42|' || numero_estacao || '|' || strftime(hora, '%Y-%m-%d %H')) AS digest
    FROM locality_stations JOIN rated_hours USING (uf, municipio)
    WHERE hora BETWEEN '2026-02-21' AND '2026-02-25'
)
SELECT
    uf, municipio, numero_estacao, hora, chuva_mm,
    (base_minutes + ('0x' || digest[9:16])::BIGINT % 71 - 10)::INTEGER AS duracao_minutos
FROM pairs
WHERE ('0x' || digest[:8])::BIGINT / 2 ** 32 < probability
