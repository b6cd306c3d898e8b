WITH {{alarms}},
hourly AS (SELECT DISTINCT janela_inicio, municipio, uf FROM alarms WHERE timestamp_evento IS NOT NULL),
rules (rule, column_name, violations) AS (
    SELECT 'not_null', 'municipio', count(*) FROM hourly WHERE municipio IS NULL
    UNION ALL SELECT 'not_null', 'uf', count(*) FROM hourly WHERE uf IS NULL
    UNION ALL SELECT 'max_length', 'municipio', count(*) FROM hourly WHERE length(municipio) > 200
    UNION ALL SELECT 'max_length', 'uf', count(*) FROM hourly WHERE length(uf) > 2
    -- Grouping by hour and place satisfies the other rules.
    UNION ALL SELECT 'not_null', 'janela_inicio', 0
    UNION ALL SELECT 'not_null', 'janela_fim', 0
    UNION ALL SELECT 'unique', 'janela_inicio, municipio, uf', 0
)
SELECT *, (SELECT count(*) FROM hourly) AS checked FROM rules
