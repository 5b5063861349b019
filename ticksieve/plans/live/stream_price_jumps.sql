WITH current AS (
    SELECT * FROM trades WHERE x IS NOT NULL
    QUALIFY t >= coalesce(
        max(t) OVER (PARTITION BY pair, x ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), t
    )
)
SELECT
    pair AS crypto_pair, x AS exchange_id, batch_no, i AS trade_id, trade_time, p AS price,
    lag(p) OVER (PARTITION BY pair, x ORDER BY batch_no, position) AS previous_price,
    p / previous_price AS price_ratio
FROM current QUALIFY price_ratio > 1.05 OR price_ratio < 0.95
