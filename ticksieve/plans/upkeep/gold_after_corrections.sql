WITH live AS (
    SELECT x, pair, i, t2, p2, s2, usd2 FROM corrected WHERE is_clean2
), missed AS (
    SELECT x, pair, i, t2, p2, s2, usd2 FROM all_corrected ANTI JOIN live USING (x, pair, i)
    WHERE source = 'backfill' AND is_clean2 AND has_identity
    QUALIFY row_number() OVER (PARTITION BY x, pair, i ORDER BY r NULLS LAST, t2, p2, s2) = 1
), silver AS (
    SELECT
        *, floor(t2 / 60000)::BIGINT * 60000 AS start,
        {'t': t2, 'named': i IS NOT NULL, 'i': coalesce(i, ''), 'p': p2} AS position
    FROM (FROM live UNION ALL FROM missed)
)
SELECT
    epoch_ms(start) AS candle_start, epoch_ms(start + 60000) AS candle_end,
    min(position).p AS open, max(p2) AS high, min(p2) AS low, max(position).p AS close,
    sum(s2) AS volume_btc, sum(usd2) AS volume_usd, count(*) AS trade_count
FROM silver GROUP BY start
HAVING start IN (SELECT minute FROM clean) OR start + 60000 <= (SELECT max(t2) - 120000 FROM silver)
