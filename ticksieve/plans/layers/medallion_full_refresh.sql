SELECT * EXCLUDE (late_count, closed) FROM landed_candles
