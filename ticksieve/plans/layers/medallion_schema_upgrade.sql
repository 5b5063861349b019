WITH timed AS (
    SELECT *, CASE WHEN t BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(t) END AS trade_time
    FROM decoded
)
SELECT
    CASE WHEN ev = 'XT' AND p > 0 AND s > 0 AND trade_time IS NOT NULL THEN 'silver' ELSE 'quarantine' END AS layer,
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, p AS price, s AS size, trade_time,
    CASE WHEN batch_no > 10 AND json_type(item -> 'seq') LIKE '%BIGINT'
         THEN TRY_CAST(item ->> 'seq' AS BIGINT) END AS feed_seq
FROM timed
