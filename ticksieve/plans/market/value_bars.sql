SELECT
    pair AS crypto_pair, ((so_far - in_cents) // 5000000)::BIGINT AS bar_no,
    min(trade_time) AS first_trade, max(trade_time) AS last_trade,
    min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close,
    sum(s) AS volume, sum(usd) AS volume_usd, count(*) AS trade_count
FROM (
    SELECT *, (cents * 100)::HUGEINT AS in_cents,
           sum(in_cents) OVER (PARTITION BY pair ORDER BY position, s ROWS UNBOUNDED PRECEDING) AS so_far
    FROM trades
)
GROUP BY 1, 2
