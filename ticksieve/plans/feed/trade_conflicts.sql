SELECT
    x AS exchange_id, pair AS crypto_pair, i AS trade_id, count(*) AS message_count,
    count(DISTINCT (p, s, t)) AS version_count, count(DISTINCT p) > 1 AS price_differs,
    count(DISTINCT s) > 1 AS size_differs, count(DISTINCT t) > 1 AS time_differs
FROM clean WHERE has_identity GROUP BY x, pair, i HAVING version_count > 1
