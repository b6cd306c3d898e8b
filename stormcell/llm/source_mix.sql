-- The words per unit of weight are the most that capping any number of the sources with least room would give.
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT
        source,
        sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT *,
        (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS per_weight
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
),
targets AS (
    SELECT source, source_size, least(weight * max(per_weight) OVER (), 3 * source_size) AS target FROM levels
),
lined_up AS (
    SELECT
        doc_id, size, source_size, target,
        coalesce(round_even(target / nullif(source_size, 0) * 16777216, 0), 0)::BIGINT AS expected,
        ('0x' || md5(concat_ws('|', '0', sized.source))[:6])::BIGINT AS random_offset,
        row_number() OVER (PARTITION BY sized.source ORDER BY size, doc_id) - 1 AS ahead
    FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
)
SELECT doc_id, size, source_size, target, copies * size AS taken, copies
FROM (
    SELECT *, (((random_offset + ahead * expected) % 16777216 + expected) // 16777216)::INTEGER AS copies FROM lined_up
)
