WITH versions AS (
    SELECT pair, minute, kind, true AS old, NULL AS p, NULL AS s, NULL AS position FROM corrected WHERE is_trade
    UNION ALL
    SELECT pair, floor(t2 / 60000)::BIGINT * 60000, kind, false, p2, s2,
           {'t': t2, 'named': i IS NOT NULL, 'i': coalesce(i, ''), 'p': p2}
    FROM corrected WHERE is_clean2 AND isfinite(p2) AND isfinite(s2) AND pair IS NOT NULL
)
SELECT
    pair AS crypto_pair, epoch_ms(minute) AS candle_start,
    count(*) FILTER (old) AS old_trade_count, count(*) FILTER (NOT old) AS trade_count,
    min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close, sum(s) AS volume
FROM versions GROUP BY pair, minute HAVING count(kind) > 0
