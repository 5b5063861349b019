WITH levels AS (
    SELECT pair, day, price_band, TRY_CAST(floor(p / price_band) AS BIGINT) AS level_no,
           count(*) AS trade_count, sum(s) AS volume
    FROM trades JOIN pairs USING (pair) WHERE isfinite(price_band) AND price_band > 0 GROUP BY ALL
)
SELECT
    pair AS crypto_pair, day AS trade_date, level_no, level_no * price_band AS level_start, trade_count, volume,
    sum(volume) OVER (PARTITION BY pair, day ORDER BY level_no) / sum(volume) OVER (PARTITION BY pair, day)
        AS cumulative_share
FROM levels WHERE level_no IS NOT NULL
