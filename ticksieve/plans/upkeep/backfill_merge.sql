SELECT x AS exchange_id, pair AS crypto_pair, i AS trade_id, trade_time, p AS price, s AS size
FROM backfill ANTI JOIN clean USING (x, pair, i)
QUALIFY row_number() OVER (PARTITION BY x, pair, i ORDER BY r NULLS LAST, t, p, s) = 1
