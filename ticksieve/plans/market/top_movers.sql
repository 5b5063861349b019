WITH moves AS (
    SELECT pair, hour, min(position).p AS open, max(position).p AS close, close / open AS price_ratio
    FROM trades GROUP BY pair, hour HAVING count(*) >= 5
)
SELECT epoch_ms(hour) AS hour_start, 'up' AS direction,
       row_number() OVER (PARTITION BY hour ORDER BY price_ratio DESC, pair)::INTEGER AS place,
       pair AS crypto_pair, open, close, price_ratio
FROM moves WHERE price_ratio > 1 QUALIFY place <= 5
UNION ALL
SELECT epoch_ms(hour), 'down', row_number() OVER (PARTITION BY hour ORDER BY price_ratio, pair)::INTEGER AS place,
       pair, open, close, price_ratio
FROM moves WHERE price_ratio < 1 QUALIFY place <= 5
