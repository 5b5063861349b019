WITH trials(upkeep) AS (VALUES ('compaction'), ('full_refresh')),
watermarks AS (
    SELECT
        max(t) FILTER (batch_no <= 4) - 120000 AS after_first,
        max(t) FILTER (batch_no <= 8) - 120000 AS after_second,
        max(t) - 120000 AS after_last
    FROM landed_clean
), seen AS (
    SELECT
        *,
        CASE WHEN batch_no > 8 THEN after_second
             WHEN batch_no > 4 AND upkeep = 'compaction' THEN after_first END AS watermark,
        is_clean AND minute + 60000 <= after_last
        AND NOT coalesce(minute + 60000 <= watermark, false) AS in_gold
    FROM trials, watermarks LEFT JOIN landed ON true
)
SELECT upkeep, 'bronze' AS layer, count(is_clean) AS row_count, count(is_clean) AS message_count
FROM seen GROUP BY upkeep
UNION ALL SELECT upkeep, 'silver', count(*) FILTER (is_clean), count(*) FILTER (is_clean)
FROM seen GROUP BY upkeep
UNION ALL SELECT upkeep, 'quarantine', count(*) FILTER (NOT is_clean), count(*) FILTER (NOT is_clean)
FROM seen GROUP BY upkeep
UNION ALL SELECT upkeep, 'gold', count(DISTINCT minute) FILTER (in_gold), count(*) FILTER (in_gold)
FROM seen GROUP BY upkeep
