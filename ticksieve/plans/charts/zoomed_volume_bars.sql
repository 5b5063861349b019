SELECT
    pair AS crypto_pair, epoch_ms(hour) AS period_start,
    sum(s) AS volume, max(s) AS largest_size, count(*) AS trade_count
FROM trades GROUP BY pair, hour
