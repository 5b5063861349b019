SELECT pair AS crypto_pair, p AS price, s AS size, usd AS trade_value_usd, x AS exchange_id FROM clean
