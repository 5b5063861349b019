SELECT
    pair AS crypto_pair, epoch_ms(minute) AS candle_start, epoch_ms(minute + 60000) AS candle_end,
    open, high, low, close, volume, volume_usd, trade_count, turnover / volume AS vwap
FROM minutes
