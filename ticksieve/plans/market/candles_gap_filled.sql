SELECT pair AS crypto_pair, epoch_ms(minute) AS candle_start, open, high, low, close, volume, trade_count, false AS filled
FROM minutes
UNION ALL
SELECT pair, epoch_ms(unnest(range(minute + 60000, following, 60000))), close, close, close, close, 0, 0, true
FROM (SELECT *, lead(minute) OVER (PARTITION BY pair ORDER BY minute) AS following FROM minutes)
WHERE following - minute <= 31 * 60000
