WITH {{screened}}
SELECT msg_partition, msg_offset, reason, id_alarme, octet_length(msg_value)::INTEGER AS body_bytes
FROM screened
WHERE reason IS NOT NULL
