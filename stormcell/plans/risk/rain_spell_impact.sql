WITH {{spells}}
SELECT
    s.*, count(id_alarme) AS alarms, count(DISTINCT numero_estacao) AS stations_hit,
    max(timestamp_fim_estimado) AS recovered_at
FROM spells AS s
LEFT JOIN alarm_history AS a
    ON a.uf = s.uf AND upper(a.municipio) = s.municipio
    AND timestamp_evento >= spell_start AND timestamp_evento < spell_end
WHERE spell_end <= TIMESTAMP '2026-02-20'
GROUP BY ALL
