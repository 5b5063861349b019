SELECT
    coalesce(exchange_id, x) AS exchange_id, exchange_name, count(is_clean) AS message_count,
    count(*) FILTER (NOT is_clean) AS quarantined_count,
    quarantined_count / nullif(message_count, 0) AS quarantined_share,
    count(*) FILTER (named) - count(DISTINCT (pair, i)) FILTER (named) AS repeat_count,
    count(*) FILTER (is_clean AND r::HUGEINT - t > 120000) AS delayed_count
FROM (SELECT *, is_clean AND pair IS NOT NULL AND i <> '' AS named FROM messages)
FULL JOIN exchanges ON x = exchange_id
GROUP BY 1, 2
