SELECT x AS exchange_id, epoch_ms(previous) AS silent_from, epoch_ms(r) AS silent_until, r - previous AS silent_ms
FROM (
    SELECT x, r, lag(r) OVER (PARTITION BY x ORDER BY r) AS previous
    FROM trade_messages WHERE x IS NOT NULL AND r BETWEEN -62135596800000 AND 253402300799999
)
WHERE r - previous > 600000
