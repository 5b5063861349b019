SELECT x AS exchange_id, condition_code, count(*) AS trade_count, sum(p * s) AS turnover,
       count(*) / max(all_trades) AS share_of_exchange
FROM (
    SELECT *, unnest(if(len(list_distinct(c)) > 0, list_distinct(c), [NULL])) AS condition_code
    FROM (SELECT x, c, p, s, count(*) OVER (PARTITION BY x) AS all_trades FROM trades)
)
GROUP BY x, condition_code
