WITH {{watermarked}}
SELECT
    janela_inicio, janela_inicio + INTERVAL 1 HOUR AS janela_fim, municipio, uf,
    count(DISTINCT numero_estacao) AS erbs_afetadas, count(id_alarme) AS total_alarmes
FROM watermarked
WHERE NOT late AND janela_fim <= (SELECT max(timestamp_evento) - INTERVAL 2 HOUR FROM placed)
GROUP BY ALL
