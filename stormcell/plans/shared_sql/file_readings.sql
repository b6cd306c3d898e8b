rain_lines AS (
    SELECT file_name, modified_at, {{file_lines}} AS lines FROM rain_files
),
rain_fields AS (
    SELECT
        file_name, modified_at, gauge[3] AS codigo_posto, gauge[1] AS uf, gauge[2] AS municipio,
        f[1] AS data_utc, f[2] AS hora_utc, f[3] AS chuva_mm_raw
    FROM (
        SELECT
            file_name, modified_at, [nullif(split(line, ';')[2], '') FOR line IN lines[2:4]] AS gauge,
            split(unnest(lines[10:]), ';') AS f
        FROM rain_lines
    )
),
parsed_lines AS (
    SELECT
        *,
        {{hour_and_rain}}
    FROM rain_fields
),
file_readings AS (SELECT * FROM parsed_lines WHERE hora IS NOT NULL)
