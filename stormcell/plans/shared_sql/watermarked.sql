{{alarms}},
placed AS (
    SELECT *, msg_timestamp::DATE AS batch_day FROM alarms
    WHERE timestamp_evento IS NOT NULL AND municipio IS NOT NULL AND uf IS NOT NULL
),
watermarks AS (
    SELECT batch_day, max(max(timestamp_evento)) OVER (
        ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 2 HOUR AS watermark
    FROM placed GROUP BY batch_day
),
watermarked AS (
    SELECT *, coalesce(janela_inicio + INTERVAL 1 HOUR <= watermark, false) AS late
    FROM placed JOIN watermarks USING (batch_day)
)
