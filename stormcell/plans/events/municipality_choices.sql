SELECT municipio, row_number() OVER (ORDER BY municipio) AS place
FROM alarm_history
WHERE municipio IS NOT NULL
GROUP BY municipio
