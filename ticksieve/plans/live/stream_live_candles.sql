SELECT
    pair AS crypto_pair, x AS exchange_id, epoch_ms(minute) AS candle_start,
    min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close,
    sum(s) AS volume, sum(usd) AS volume_usd, count(*) AS trade_count, max(batch_no) AS last_batch
FROM trades GROUP BY pair, x, minute
