SELECT
    day AS trade_date, count(*) AS trade_count, count(DISTINCT pair) AS pair_count,
    min(trade_time) AS first_trade, max(trade_time) AS last_trade
FROM clean GROUP BY day
