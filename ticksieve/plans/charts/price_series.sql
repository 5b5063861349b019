SELECT
    pair AS crypto_pair, row_number() OVER (PARTITION BY pair ORDER BY t, i NULLS FIRST, p) AS point_no,
    trade_time, p AS price
FROM clean
