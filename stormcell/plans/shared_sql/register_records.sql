register_lines AS (
    SELECT file_name, {{file_lines}} AS lines FROM register_files
),
register_fields AS (
    SELECT file_name, [
        nullif(regexp_replace(field[:-2], '^"(.*)"$', '\1'), '')
        FOR field IN regexp_extract_all(line || ';', '("[^"]*"|[^;]*);')
    ] AS f
    FROM (SELECT file_name, unnest(lines[2:]) AS line FROM register_lines WHERE len(split(lines[1], ';')) = 15)
    WHERE trim(line) <> ''
),
register_records AS (
    SELECT
        file_name, f[1] AS prestadora, f[2] AS cnpj, f[3] AS numero_estacao, f[4] AS tipo_estacao, f[5] AS uf,
        f[6] AS codigo_uf, f[7] AS municipio, f[8] AS codigo_municipio, f[9] AS logradouro, f[10] AS latitude,
        f[11] AS longitude, f[12] AS freq_inicial_mhz, f[13] AS freq_final_mhz, f[14] AS azimute,
        f[15] AS emissao
    FROM register_fields
)
