{{readings}},
{{bands}},
rated_hours AS (SELECT * FROM locality_hours JOIN bands ON chuva_mm >= least_mm AND chuva_mm < below_mm)
