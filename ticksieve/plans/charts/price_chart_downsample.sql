SELECT DISTINCT pair AS crypto_pair, trade_time, p AS price
FROM (SELECT *, floor(t / 900000) AS quarter FROM trades)
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY pair, quarter ORDER BY position),
    row_number() OVER (PARTITION BY pair, quarter ORDER BY position DESC),
    row_number() OVER (PARTITION BY pair, quarter ORDER BY p, position),
    row_number() OVER (PARTITION BY pair, quarter ORDER BY p DESC, position)
)
