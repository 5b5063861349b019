WITH sizes AS (
    SELECT
        count(*) AS all_rows, count(*) FILTER (is_clean) AS clean_rows, count(DISTINCT reason) AS reasons,
        count(*) FILTER (is_clean AND isfinite(usd)) AS finite_rows,
        count(DISTINCT usd) FILTER (is_clean AND isfinite(usd)) AS finite_values
    FROM landed
)
SELECT unnest(['price_series', 'volume_series', 'price_volume_points']) AS dataset,
       clean_rows AS row_count, clean_rows AS message_count FROM sizes
UNION ALL SELECT 'value_histogram', if(finite_values > 1, 15, finite_values), finite_rows FROM sizes
UNION ALL SELECT 'quality_summary', 2, all_rows FROM sizes
UNION ALL SELECT 'quarantine_reasons', reasons, all_rows - clean_rows FROM sizes
