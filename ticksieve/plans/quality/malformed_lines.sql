WITH mistyped AS (
    SELECT line_id FROM decoded
    WHERE (p IS NULL AND (item ->> 'p') IS NOT NULL) OR (s IS NULL AND (item ->> 's') IS NOT NULL)
       OR (t IS NULL AND (item ->> 't') IS NOT NULL) OR (r IS NULL AND (item ->> 'r') IS NOT NULL)
       OR (x IS NULL AND (item ->> 'x') IS NOT NULL) OR (c IS NULL AND (item ->> 'c') IS NOT NULL)
)
SELECT
    line_id, batch_no,
    CASE WHEN document IS NULL THEN 'not_json' WHEN NOT only_objects THEN 'not_message' ELSE 'wrong_type' END AS problem,
    raw_line
FROM judged_lines WHERE NOT only_objects OR line_id IN (SELECT line_id FROM mistyped)
