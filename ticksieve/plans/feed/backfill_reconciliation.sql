WITH statuses AS (
    SELECT
        x,
        CASE WHEN bool_or(l.p = b.p AND l.s = b.s AND l.t = b.t) THEN 'match'
             WHEN count(l.t) = 0 THEN 'only_backfill'
             WHEN count(b.t) > 0 THEN 'differs'
             WHEN bool_or(l.covered) THEN 'only_live' END AS status
    FROM (SELECT *, minute IN (SELECT minute FROM backfill) AS covered FROM clean WHERE has_identity) l
    FULL JOIN backfill b USING (x, pair, i)
    GROUP BY x, pair, i
)
SELECT x AS exchange_id, status, count(*) AS trade_count FROM statuses WHERE status IS NOT NULL GROUP BY ALL
