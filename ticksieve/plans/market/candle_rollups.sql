SELECT
    width_minutes, pair AS crypto_pair,
    epoch_ms(floor(t / (width_minutes * 60000))::BIGINT * width_minutes * 60000) AS candle_start,
    min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close,
    sum(s) AS volume, sum(usd) AS volume_usd, count(*) AS trade_count, count(DISTINCT minute) AS traded_minutes
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM trades)
GROUP BY 1, 2, 3
