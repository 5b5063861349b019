SELECT
    i AS trade_id, ev AS event_type, pair AS crypto_pair, p AS price, s AS size,
    usd AS trade_value_usd, trade_time, x AS exchange_id, c AS conditions
FROM messages
