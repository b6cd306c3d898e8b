bodies AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM alarm_messages)
)
