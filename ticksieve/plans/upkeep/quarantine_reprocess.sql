SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id,
    CASE WHEN kind IS NULL THEN 'no_correction' WHEN kind = 'cancel' THEN 'cancelled'
         WHEN is_clean2 THEN 'recovered' ELSE 'still_bad' END AS outcome,
    correction_id, ev2 AS event_type, p2 AS price, s2 AS size, trade_time2 AS trade_time,
    CASE WHEN is_clean2 THEN usd2 END AS trade_value_usd
FROM corrected WHERE NOT is_clean
