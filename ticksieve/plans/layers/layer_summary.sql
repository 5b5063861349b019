WITH counts(layer, row_count) AS (
    SELECT 'bronze', count(*) FROM landed
    UNION ALL SELECT 'silver', count(*) FROM landed WHERE is_clean
    UNION ALL SELECT 'quarantine', count(*) FROM landed WHERE NOT is_clean
    UNION ALL SELECT 'gold', count(*) FROM landed_candles WHERE closed
)
SELECT *, row_count / nullif((SELECT count(*) FROM landed), 0) AS share_of_bronze FROM counts
