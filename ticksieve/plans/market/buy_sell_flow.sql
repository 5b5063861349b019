WITH hours AS (
    SELECT
        pair AS crypto_pair, epoch_ms(hour) AS hour_start, sum(if(buys AND NOT sells, s, 0)) AS buy_volume,
        sum(if(sells AND NOT buys, s, 0)) AS sell_volume, sum(if(buys = sells, s, 0)) AS unsided_volume
    FROM (SELECT *, list_contains(c, 2) IS TRUE AS buys, list_contains(c, 1) IS TRUE AS sells FROM trades)
    GROUP BY ALL
)
SELECT
    *, buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
    sum(buy_volume) OVER so_far / nullif(sum(buy_volume + sell_volume) OVER so_far, 0) AS running_buy_share
FROM hours WINDOW so_far AS (PARTITION BY crypto_pair ORDER BY hour_start)
