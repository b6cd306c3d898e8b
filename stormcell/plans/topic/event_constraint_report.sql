WITH {{alarms}},
rules (rule, column_name, violations) AS (
    SELECT 'not_null', 'id_alarme', count(*) FROM alarms WHERE id_alarme IS NULL
    UNION ALL SELECT 'not_null', 'numero_estacao', count(*) FROM alarms WHERE numero_estacao IS NULL
    UNION ALL SELECT 'not_null', 'timestamp_evento', count(*) FROM alarms WHERE timestamp_evento IS NULL
    UNION ALL SELECT 'max_length', 'id_alarme', count(*) FROM alarms WHERE length(id_alarme) > 36
    UNION ALL SELECT 'max_length', 'numero_estacao', count(*) FROM alarms WHERE length(numero_estacao) > 20
    UNION ALL SELECT 'max_length', 'prestadora', count(*) FROM alarms WHERE length(prestadora) > 200
    UNION ALL SELECT 'max_length', 'municipio', count(*) FROM alarms WHERE length(municipio) > 200
    UNION ALL SELECT 'max_length', 'uf', count(*) FROM alarms WHERE length(uf) > 2
    UNION ALL SELECT 'max_length', 'tipo_alarme', count(*) FROM alarms WHERE length(tipo_alarme) > 50
    UNION ALL SELECT 'unique', 'id_alarme', count(id_alarme) - count(DISTINCT id_alarme) FROM alarms
    UNION ALL SELECT 'new_id', 'id_alarme', count(*) FROM alarms SEMI JOIN alarm_history USING (id_alarme)
)
SELECT *, (SELECT count(*) FROM alarm_messages) AS checked FROM rules
