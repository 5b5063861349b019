SELECT
    epoch_ms(start) AS window_start, epoch_ms(start + 900000) AS window_end, count(*) AS message_count,
    count(*) FILTER (NOT is_clean) AS quarantined_count, quarantined_count / message_count AS quarantined_share
FROM (
    SELECT is_clean, floor(r / 900000)::BIGINT * 900000 AS start
    FROM messages WHERE r BETWEEN -62135596800000 AND 253402300799999
)
GROUP BY start HAVING quarantined_count > 3 AND 10 * quarantined_count > message_count
