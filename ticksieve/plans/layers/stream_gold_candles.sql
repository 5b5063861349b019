SELECT
    epoch_ms(minute) AS candle_start, epoch_ms(minute + 60000) AS candle_end,
    min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close,
    sum(s) AS volume_btc, sum(usd) AS volume_usd, count(*) AS trade_count
FROM landed_clean
WHERE minute + 60000 > greatest(watermark, 0)
  AND minute + 60000 <= (SELECT max(t) - 120000 FROM landed_clean)
GROUP BY minute
