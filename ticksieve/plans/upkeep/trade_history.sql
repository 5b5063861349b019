WITH numbered AS (
    SELECT *, row_number() OVER issue AS version_no, lead(issued_at) OVER issue AS valid_to
    FROM trade_corrections WHERE kind IN ('amend', 'cancel')
    WINDOW issue AS (PARTITION BY x, pair, i ORDER BY issued_at, correction_id)
), versions AS (
    SELECT x, pair, i, 0 AS version_no, ev, p, s, t, NULL AS correction_id, NULL AS valid_from, issued_at AS valid_to
    FROM trade_messages LEFT JOIN (FROM numbered WHERE version_no = 1) USING (x, pair, i)
    UNION ALL
    SELECT x, pair, i, version_no, coalesce(new_ev, ev), coalesce(new_p, p), coalesce(new_s, s), coalesce(new_t, t),
           correction_id, issued_at, valid_to
    FROM trade_messages JOIN numbered USING (x, pair, i) WHERE kind = 'amend'
)
SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, version_no, p AS price, s AS size,
    epoch_ms(t) AS trade_time, correction_id, valid_from, valid_to
FROM versions
WHERE coalesce(ev = 'XT' AND p > 0 AND s > 0 AND t BETWEEN -62135596800000 AND 253402300799999, false)
