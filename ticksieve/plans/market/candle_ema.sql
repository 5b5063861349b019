WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT pair, minute, close, row_number() OVER (PARTITION BY pair ORDER BY minute) AS n FROM minutes
), smoothed(pair, n, minute, close, ema_12, ema_26, gain, loss) AS (
    SELECT pair, n, minute, close, close, close, NULL::DOUBLE, NULL::DOUBLE FROM numbered WHERE n = 1
    UNION ALL
    SELECT
        b.pair, b.n, b.minute, b.close,
        (1 - 2 / 13) * ema_12 + 2 / 13 * b.close, (1 - 2 / 27) * ema_26 + 2 / 27 * b.close,
        coalesce(13 / 14 * gain + greatest(b.close - a.close, 0) / 14, greatest(b.close - a.close, 0)),
        coalesce(13 / 14 * loss + greatest(a.close - b.close, 0) / 14, greatest(a.close - b.close, 0))
    FROM smoothed a JOIN numbered b ON a.pair = b.pair AND b.n = a.n + 1
)
SELECT pair AS crypto_pair, epoch_ms(minute) AS candle_start, close, ema_12, ema_26,
       100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM smoothed
