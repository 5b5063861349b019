SELECT
    pair AS crypto_pair, x AS exchange_id, i AS trade_id, trade_time, p AS price,
    median AS median_price, p / median AS price_ratio
FROM trades JOIN hour_medians USING (pair, hour)
WHERE n >= 5 AND (p / median > 1.2 OR p / median < 0.8)
