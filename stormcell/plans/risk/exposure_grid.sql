WITH {{rated_hours}},
{{locality_stations}}
SELECT numero_estacao, hora, chuva_mm, probability AS prob_queda, base_minutes
FROM locality_stations JOIN rated_hours USING (uf, municipio)
WHERE uf = 'MG' AND municipio = 'JUIZ DE FORA' AND hora BETWEEN '2026-02-21' AND '2026-02-25'
