SELECT 'bronze' AS layer, count(*) FILTER (batch_no < 9) AS expired_count, count(*) FILTER (batch_no >= 9) AS row_count
FROM landed
UNION ALL SELECT 'silver', count(*) FILTER (day < '2025-03-10'), count(*) FILTER (day >= '2025-03-10')
FROM landed WHERE is_clean
UNION ALL SELECT 'quarantine', count(*) FILTER (batch_no < 9), count(*) FILTER (batch_no >= 9)
FROM landed WHERE NOT is_clean
UNION ALL SELECT 'gold', 0, count(*) FROM landed_candles WHERE closed
