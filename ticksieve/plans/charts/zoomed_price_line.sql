SELECT DISTINCT pair AS crypto_pair, trade_time, p AS price
FROM trades
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY pair, hour ORDER BY position),
    row_number() OVER (PARTITION BY pair, hour ORDER BY position DESC),
    row_number() OVER (PARTITION BY pair, hour ORDER BY p, position),
    row_number() OVER (PARTITION BY pair, hour ORDER BY p DESC, position)
)
