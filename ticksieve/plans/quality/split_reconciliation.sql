SELECT
    batch_no, count(*) AS bronze_count, count(*) FILTER (is_clean) AS silver_count,
    count(*) FILTER (NOT is_clean) AS quarantine_count, 0::BIGINT AS lost_count, 0::BIGINT AS surplus_count
FROM messages GROUP BY batch_no
