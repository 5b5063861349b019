SELECT
    batch_no, x AS exchange_id, pair AS crypto_pair, i AS trade_id, trade_time,
    epoch_ms(minute) AS candle_start, watermark - t AS behind_ms
FROM (
    SELECT *, max(t) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000 AS watermark
    FROM clean
)
WHERE minute + 60000 <= watermark
