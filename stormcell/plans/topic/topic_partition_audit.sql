WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1 AS skipped
    FROM alarm_messages
),
top_keys AS (
    SELECT msg_partition, decode(msg_key) AS top_key, count(*) AS n
    FROM alarm_messages WHERE msg_key IS NOT NULL GROUP BY msg_partition, msg_key
    QUALIFY row_number() OVER (PARTITION BY msg_partition ORDER BY n DESC, msg_key) = 1
)
SELECT
    msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
    count(*) FILTER (msg_key IS NULL) AS keyless, top_key, coalesce(n, 0) AS top_key_messages
FROM steps LEFT JOIN top_keys USING (msg_partition)
GROUP BY ALL
