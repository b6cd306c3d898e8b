WITH {{alarms}}
SELECT * EXCLUDE (msg_timestamp, msg_value, broken, janela_inicio) FROM alarms
