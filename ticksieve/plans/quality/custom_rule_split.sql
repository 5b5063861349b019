WITH checked AS (
    SELECT *, list_filter([
        ('valid_price', 'Invalid price', valid_price),
        ('valid_size', 'Invalid size', valid_size),
        ('valid_trade_time', 'Missing trade time', valid_trade_time),
        ('valid_event_type', 'Unexpected event type', valid_event_type),
        ('finite_numbers', 'Not finite', isfinite(p) AND isfinite(s)),
        ('listed_exchange', 'Unlisted exchange', exchange_id IS NOT NULL),
        ('listed_pair', 'Unlisted pair', listed IS NOT NULL),
        ('not_ahead', 'Unknown', t::HUGEINT - r <= 60000)
    ], lambda rule: rule[3] IS NOT TRUE) AS failed
    FROM messages
    LEFT JOIN exchanges ON x = exchange_id
    LEFT JOIN (SELECT pair AS listed FROM pairs) ON pair = listed
)
SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, p AS price, s AS size, t AS trade_timestamp_ms,
    failed[1][2] AS quarantine_reason, list_transform(failed, lambda rule: rule[1]) AS failed_rules
FROM checked WHERE len(failed) > 0
