locality_stations AS (
    SELECT DISTINCT uf, upper(municipio) AS municipio, numero_estacao FROM station_register
    WHERE uf IS NOT NULL AND municipio IS NOT NULL AND numero_estacao IS NOT NULL
)
