SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, p2 AS price, s2 AS size,
    trade_time2 AS trade_time, usd2 AS trade_value_usd, correction_id
FROM corrected WHERE is_clean AND is_clean2
