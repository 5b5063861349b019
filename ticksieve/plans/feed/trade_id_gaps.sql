SELECT
    x AS exchange_id, pair AS crypto_pair, previous + 1 AS first_missing, n - 1 AS last_missing,
    n - previous - 1 AS missing_count
FROM (
    SELECT x, pair, i::BIGINT AS n, lag(n) OVER (PARTITION BY x, pair ORDER BY n) AS previous
    FROM trade_messages WHERE x IS NOT NULL AND pair IS NOT NULL AND regexp_full_match(i, '[0-9]{1,18}')
)
WHERE n - previous > 1
