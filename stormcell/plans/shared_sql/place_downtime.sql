{{spans}},
-- Each span without the part that the station's earlier spans in the same place cover.
place_downtime AS (
    SELECT municipio, uf, numero_estacao, span_end AS down_until, greatest(span_start, max(span_end) OVER (
        PARTITION BY municipio, uf, numero_estacao ORDER BY span_start, id_alarme
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS down_from
    FROM spans QUALIFY down_from < down_until
)
