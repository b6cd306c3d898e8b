WITH {{watermarked}}
SELECT msg_partition, msg_offset, id_alarme, municipio, uf, timestamp_evento, watermark FROM watermarked WHERE late
