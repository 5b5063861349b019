WITH marked AS (
    SELECT minute, max(t) OVER (ORDER BY r::HUGEINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM clean WHERE r IS NOT NULL
)
SELECT
    delay_seconds, count(minute) AS late_count, late_count / nullif((SELECT count(*) FROM marked), 0) AS late_share,
    count(DISTINCT minute) AS candles_affected
FROM (SELECT unnest([0, 10, 30, 120, 300, 900, 3600]) AS delay_seconds)
LEFT JOIN marked ON minute + 60000 <= mark - delay_seconds * 1000
GROUP BY delay_seconds
