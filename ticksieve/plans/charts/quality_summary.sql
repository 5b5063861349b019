SELECT category, count(m.is_clean) AS trade_count, trade_count / nullif((SELECT count(*) FROM messages), 0) AS share
FROM (VALUES ('Clean (Silver)', true), ('Quarantined', false)) categories(category, is_clean)
LEFT JOIN messages m ON m.is_clean = categories.is_clean
GROUP BY category
