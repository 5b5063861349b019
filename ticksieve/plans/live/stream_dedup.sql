SELECT x AS exchange_id, pair AS crypto_pair, i AS trade_id, trade_time, p AS price, s AS size, min(batch_no) AS batch_no
FROM clean GROUP BY ALL
