WITH results AS (
    UNPIVOT (
        SELECT COLUMNS('^valid_'), list_sum([valid_price, valid_size, valid_trade_time, valid_event_type]) AS passes
        FROM messages
    ) ON COLUMNS('^valid_') INTO NAME rule_name VALUE passed
)
SELECT
    rule_name, count(*) FILTER (passed) AS passed_count, count(*) FILTER (NOT passed) AS failed_count,
    count(*) FILTER (NOT passed AND passes = 3) AS failed_alone_count,
    failed_count / nullif(count(passed), 0) AS failed_share
FROM (SELECT unnest(['valid_price', 'valid_size', 'valid_trade_time', 'valid_event_type']) AS rule_name)
LEFT JOIN results USING (rule_name)
GROUP BY rule_name
