SELECT
    batch_no, rule_name, count(*) FILTER (passed) AS passed_count, count(*) FILTER (NOT passed) AS failed_count,
    (sum(failed_count) OVER (PARTITION BY rule_name ORDER BY batch_no))::BIGINT AS running_failed_count,
    50 * failed_count > count(*) AS alert
FROM (
    UNPIVOT (SELECT batch_no, COLUMNS('^valid_') FROM messages) ON COLUMNS('^valid_') INTO NAME rule_name VALUE passed
)
GROUP BY batch_no, rule_name
