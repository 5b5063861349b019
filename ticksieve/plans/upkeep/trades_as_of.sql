WITH known AS (
    SELECT * FROM trade_corrections WHERE kind IN ('amend', 'cancel') AND issued_at <= '2025-03-10'
    QUALIFY row_number() OVER (PARTITION BY x, pair, i ORDER BY issued_at DESC, correction_id DESC) = 1
), standing AS (
    SELECT x, pair, i, correction_id, coalesce(new_ev, ev) AS ev, coalesce(new_p, p) AS p,
           coalesce(new_s, s) AS s, coalesce(new_t, t) AS t
    FROM trade_messages LEFT JOIN known USING (x, pair, i) WHERE kind IS DISTINCT FROM 'cancel'
)
SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, ev AS event_type, p AS price, s AS size,
    coalesce(round(TRY_CAST((p * s)::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE, p * s) AS trade_value_usd,
    epoch_ms(t) AS trade_time, correction_id
FROM standing
WHERE coalesce(ev = 'XT' AND p > 0 AND s > 0 AND t BETWEEN -62135596800000 AND 253402300799999, false)
