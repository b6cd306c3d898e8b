SELECT
    decode(msg_key) AS numero_estacao,
    count(*) AS messages,
    (SELECT count(msg_key) FROM alarm_messages) AS keyed_messages
FROM alarm_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
HAVING messages * 1000 > (SELECT count(msg_key) FROM alarm_messages)
