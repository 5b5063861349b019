WITH readings AS (
    SELECT *, t::HUGEINT AS sent, list_filter([
        ('seconds', sent * 1000),
        ('microseconds', (sent - (sent % 1000 + 1000) % 1000) // 1000),
        ('nanoseconds', (sent - (sent % 1000000 + 1000000) % 1000000) // 1000000),
        ('received', r::HUGEINT)
    ], lambda reading: abs(reading[2] - r) <= 86400000)[1] AS repair
    FROM messages
    WHERE valid_price AND valid_size AND valid_event_type
      AND r >= epoch_ms(TIMESTAMP '0002-01-01') AND r < epoch_ms(TIMESTAMP '9999-01-01')
)
SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, p AS price, s AS size, t AS trade_timestamp_ms,
    r AS received_timestamp_ms, epoch_ms(repair[2]::BIGINT) AS trade_time, repair[1] AS repair_kind
FROM readings WHERE t IS NULL OR abs(sent - r) > 86400000
