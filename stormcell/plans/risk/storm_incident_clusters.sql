-- Brute force: from each cell without a lesser neighbour, every cell that it can reach.
WITH RECURSIVE {{positions}},
active AS (
    SELECT
        date_trunc('hour', timestamp_evento) AS hora, floor(4 * lat)::INTEGER AS cell_lat,
        floor(4 * lon)::INTEGER AS cell_lon, count(DISTINCT numero_estacao) AS stations
    FROM alarm_history JOIN positions USING (numero_estacao)
    GROUP BY ALL HAVING stations >= 2
),
cells AS (SELECT *, row_number() OVER (ORDER BY hora, cell_lat, cell_lon) AS cell FROM active),
links AS (
    SELECT a.cell, b.cell AS other
    FROM cells AS a JOIN cells AS b ON b.hora BETWEEN a.hora - INTERVAL 1 HOUR AND a.hora + INTERVAL 1 HOUR
    WHERE abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
reached (origin, cell) AS (
    SELECT cell, cell FROM links GROUP BY cell HAVING min(other) = cell
    UNION
    SELECT origin, other FROM reached JOIN links USING (cell)
),
incidents AS (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell)
SELECT
    cells.* EXCLUDE (cell), least_cell.hora AS incident_hora, least_cell.cell_lat AS incident_lat,
    least_cell.cell_lon AS incident_lon, count(*) OVER (PARTITION BY origin) AS incident_cells
FROM cells JOIN incidents USING (cell) JOIN cells AS least_cell ON least_cell.cell = origin
