WITH closes AS (SELECT pair, day, floor(t / 300000) AS period, max(position).p AS close FROM trades GROUP BY ALL)
SELECT
    pair AS crypto_pair, day AS trade_date, count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS volatility, max(1 - close / peak) AS max_drawdown
FROM (
    SELECT *, ln(close / lag(close) OVER in_day) AS log_return, max(close) OVER in_day AS peak
    FROM closes WINDOW in_day AS (PARTITION BY pair, day ORDER BY period)
)
GROUP BY pair, day HAVING count(*) >= 2
