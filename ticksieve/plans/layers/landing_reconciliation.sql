WITH uploads AS (
    SELECT batch_no, (SELECT count(*) FROM landed WHERE landed.batch_no = listed.batch_no) AS messages
    FROM (SELECT DISTINCT batch_no FROM trade_lines) listed
)
SELECT
    stage, batch_no, messages AS landed_count,
    if(stage = 'found' AND batch_no = 3, 0, messages) AS bronze_count,
    messages - bronze_count AS missing_count, 0::BIGINT AS surplus_count
FROM uploads, (VALUES ('found'), ('resumed'), ('refreshed')) stages(stage)
WHERE batch_no <> 4 OR stage = 'refreshed'
