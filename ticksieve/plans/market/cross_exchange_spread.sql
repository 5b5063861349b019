SELECT
    pair AS crypto_pair, epoch_ms(minute) AS candle_start, count(*) AS exchange_count,
    first(x ORDER BY close, x) AS low_exchange, min(close) AS low_close,
    first(x ORDER BY close DESC, x) AS high_exchange, max(close) AS high_close,
    (high_close - low_close) / low_close * 10000 AS spread_bps
FROM (SELECT pair, minute, x, max(position).p AS close FROM trades WHERE x IS NOT NULL GROUP BY ALL)
GROUP BY pair, minute HAVING count(*) >= 2
