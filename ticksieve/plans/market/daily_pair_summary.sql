WITH days AS (
    SELECT
        pair, day, max(position).p AS close, count(*) AS trade_count, count(DISTINCT x) AS exchange_count,
        sum(p * s) AS turnover, turnover / sum(s) AS vwap, sum(p * held) / sum(held) AS twap
    FROM (
        SELECT *, coalesce(lead(t) OVER (PARTITION BY pair, day ORDER BY position), epoch_ms(day + 1)) - t AS held
        FROM trades
    )
    GROUP BY pair, day
)
SELECT today.pair AS crypto_pair, today.day AS trade_date, today.* EXCLUDE (pair, day),
       today.close / before.close AS close_ratio
FROM days today LEFT JOIN days before ON today.pair = before.pair AND today.day = before.day + 1
