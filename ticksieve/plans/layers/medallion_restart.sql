WITH runs(run_no, last_upload) AS (VALUES (1, 6), (2, 2147483647), (3, 2147483647)),
seen AS (
    SELECT
        *,
        is_clean
        AND minute + 60000 <= max(t) FILTER (is_clean) OVER (PARTITION BY run_no) - 120000
        AND NOT coalesce(
            batch_no > 6 AND minute + 60000 <= (SELECT max(t) - 120000 FROM landed_clean WHERE batch_no <= 6),
            false
        ) AS in_gold
    FROM runs LEFT JOIN landed ON batch_no <= last_upload
)
SELECT run_no, 'bronze' AS layer, count(is_clean) AS row_count, count(is_clean) AS message_count
FROM seen GROUP BY run_no
UNION ALL SELECT run_no, 'silver', count(*) FILTER (is_clean), count(*) FILTER (is_clean)
FROM seen GROUP BY run_no
UNION ALL SELECT run_no, 'quarantine', count(*) FILTER (NOT is_clean), count(*) FILTER (NOT is_clean)
FROM seen GROUP BY run_no
UNION ALL SELECT run_no, 'gold', count(DISTINCT minute) FILTER (in_gold), count(*) FILTER (in_gold)
FROM seen GROUP BY run_no
