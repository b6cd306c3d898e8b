WITH {{episodes}},
ranges AS (
    SELECT DISTINCT numero_estacao, d[1] AS low, d[2] AS high, is_sector, CASE WHEN is_sector THEN d[3] END AS azimuth
    FROM (
        SELECT numero_estacao, [
            CASE WHEN regexp_full_match(t, ' *-?(\d+[.,]?\d*|[.,]\d+) *') THEN replace(trim(t), ',', '.')::DOUBLE END
            FOR t IN [freq_inicial_mhz, freq_final_mhz, azimute]
        ] AS d
        FROM station_register
    ), (VALUES (true), (false)) AS scopes (is_sector)
    WHERE numero_estacao IS NOT NULL AND d[1] < d[2]
),
added AS (
    SELECT *, greatest(0, high - greatest(low, max(high) OVER (
        PARTITION BY numero_estacao, is_sector, azimuth ORDER BY low, high
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ))) AS mhz
    FROM ranges
),
downtime AS (
    SELECT numero_estacao, sum(epoch_us(episode_end) - epoch_us(episode_start)) / 3600e6 AS hours
    FROM episodes GROUP BY numero_estacao
)
SELECT
    numero_estacao,
    count(DISTINCT [azimuth]) FILTER (is_sector) AS sectors,
    sum(mhz) FILTER (is_sector) AS sector_mhz,
    sum(mhz) FILTER (NOT is_sector) AS spectrum_mhz,
    sector_mhz * coalesce(max(hours), 0) AS lost_mhz_hours
FROM added LEFT JOIN downtime USING (numero_estacao)
GROUP BY numero_estacao
