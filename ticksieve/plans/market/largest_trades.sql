SELECT
    pair AS crypto_pair, day AS trade_date,
    row_number() OVER (PARTITION BY pair, day ORDER BY usd DESC, t, i NULLS FIRST, x NULLS FIRST, p, s)::INTEGER AS place,
    trade_time, i AS trade_id, x AS exchange_id, p AS price, s AS size, usd AS trade_value_usd
FROM trades QUALIFY place <= 10
