SELECT
    pair AS crypto_pair, epoch_ms(start) AS window_start, epoch_ms(start + 300000) AS window_end,
    count(*) AS trade_count, sum(s) AS volume, sum(p * s) / sum(s) AS vwap
FROM (SELECT *, minute - unnest(range(5)) * 60000 AS start FROM trades)
WHERE start + 300000 <= (SELECT max(t) - 120000 FROM trades)
GROUP BY pair, start
