SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, trade_time, p AS price, s AS size,
    if(has_identity, count(*) OVER (PARTITION BY x, pair, i), 1) AS copies
FROM clean
QUALIFY NOT has_identity
     OR row_number() OVER (PARTITION BY x, pair, i ORDER BY batch_no, r NULLS LAST, t, p, s) = 1
