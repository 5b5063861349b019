SELECT
    pair AS crypto_pair, x AS exchange_id, i AS trade_id, trade_time, p AS price, s AS size,
    price_before, price_after, price_after / price_before AS impact_ratio
FROM (
    SELECT
        *,
        (max(position) OVER (PARTITION BY pair ORDER BY t RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING)).p AS price_before,
        (max(position) OVER (PARTITION BY pair ORDER BY t RANGE BETWEEN 1 FOLLOWING AND 60000 FOLLOWING)).p AS price_after
    FROM trades
)
WHERE p * s >= 10000
