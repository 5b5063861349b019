SELECT
    pair AS crypto_pair, row_number() OVER (PARTITION BY pair ORDER BY t, i NULLS FIRST, s) AS point_no,
    trade_time, s AS size
FROM clean
