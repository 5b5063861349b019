WITH objects AS (
    SELECT * FROM (SELECT batch_no, unnest(items) AS item FROM listed_lines) WHERE json_type(item) = 'OBJECT'
), members AS (
    SELECT batch_no, unnest(json_keys(item)) AS key_name, unnest(json_type(item, '$.*')) AS kind FROM objects
)
SELECT
    key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS message_count, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
    key_name IN ('ev', 'pair', 'p', 's', 't', 'c', 'i', 'x', 'r') AS in_schema
FROM members GROUP BY ALL
