SELECT
    pair AS crypto_pair, x AS exchange_id, trade_time, i AS trade_id, p AS price, s AS size,
    count(*) OVER (PARTITION BY pair, x) AS trade_count
FROM trades QUALIFY row_number() OVER (PARTITION BY pair, x ORDER BY position DESC, s DESC) = 1
