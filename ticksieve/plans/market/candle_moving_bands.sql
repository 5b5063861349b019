SELECT
    pair AS crypto_pair, epoch_ms(minute) AS candle_start, close, moving_average,
    moving_average + 2 * spread AS upper_band, moving_average - 2 * spread AS lower_band
FROM (
    SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS moving_average,
           stddev_pop(close) OVER recent AS spread
    FROM minutes WINDOW recent AS (PARTITION BY pair ORDER BY minute ROWS 19 PRECEDING)
)
