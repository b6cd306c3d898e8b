WITH {{register_records}},
known AS (SELECT DISTINCT numero_estacao, 'replaced' AS outcome FROM station_register)
SELECT *, 'kept' AS outcome FROM station_register ANTI JOIN register_records USING (numero_estacao)
UNION ALL
SELECT register_records.* EXCLUDE (file_name), coalesce(outcome, 'added')
FROM register_records LEFT JOIN known USING (numero_estacao)
WHERE numero_estacao IS NOT NULL
