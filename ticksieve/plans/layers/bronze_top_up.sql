SELECT
    ev AS event_type, pair AS crypto_pair, p AS price, s AS size, t AS trade_timestamp_ms,
    c AS conditions, i AS trade_id, x AS exchange_id, r AS received_timestamp_ms, batch_no,
    (ev = 'XT' AND pair = 'X:BTC-USD') IS NOT TRUE AS topped_up
FROM landed
