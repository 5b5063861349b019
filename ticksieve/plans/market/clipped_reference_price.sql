WITH RECURSIVE passes(pair, hour, pass, trade_count, p, s) AS (
    SELECT pair, hour, 0, count(*) OVER (PARTITION BY pair, hour), p, s FROM trades
    UNION ALL
    SELECT pair, hour, pass + 1, trade_count, p, s
    FROM (
        SELECT
            *,
            abs(p - avg(p) OVER remaining) > 3.5 * stddev_pop(p) OVER remaining
                AND min(p) OVER remaining < max(p) OVER remaining AS far
        FROM passes WINDOW remaining AS (PARTITION BY pair, hour)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY pair, hour) AND NOT far
)
SELECT
    pair AS crypto_pair, epoch_ms(hour) AS hour_start, trade_count, count(*) AS kept_count,
    pass AS rounds, sum(p * s) / sum(s) AS reference_price, min(p) AS low, max(p) AS high
FROM (SELECT * FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY pair, hour))
GROUP BY pair, hour, trade_count, pass
