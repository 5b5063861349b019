WITH pauses AS (SELECT *, t - lag(t) OVER (PARTITION BY pair, x ORDER BY t) AS pause FROM trades),
numbered AS (SELECT *, count(*) FILTER (pause > 1000) OVER (PARTITION BY pair, x ORDER BY t) AS burst FROM pauses)
SELECT
    pair AS crypto_pair, x AS exchange_id, min(trade_time) AS first_trade, max(trade_time) AS last_trade,
    count(*) AS trade_count, sum(s) AS volume, min(p) AS low, max(p) AS high
FROM numbered GROUP BY pair, x, burst HAVING count(*) >= 10
