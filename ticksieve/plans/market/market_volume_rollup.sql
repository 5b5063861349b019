WITH named AS (
    SELECT day, coalesce(sector, 'unknown') AS sector, coalesce(exchange_name, 'unknown') AS exchange_name,
           p * s AS value, sum(p * s) OVER (PARTITION BY day) AS of_day
    FROM trades LEFT JOIN pairs USING (pair) LEFT JOIN exchanges ON x = exchange_id
)
SELECT
    day AS trade_date, ['sector_exchange', 'sector', 'exchange', 'day'][grouping(sector, exchange_name) + 1] AS grain,
    sector, exchange_name, count(*) AS trade_count, sum(value) AS turnover, turnover / max(of_day) AS share_of_day
FROM named GROUP BY day, CUBE (sector, exchange_name)
