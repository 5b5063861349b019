WITH finite AS (SELECT usd, min(usd) OVER () AS lo, max(usd) OVER () AS hi FROM clean WHERE isfinite(usd)),
bins AS (SELECT lo, hi, unnest(range(if(lo = hi, 1, 15)))::INTEGER AS bin FROM (SELECT DISTINCT lo, hi FROM finite)),
placed AS (SELECT if(lo = hi, 0, least(floor((usd - lo) / (hi - lo) * 15), 14)) AS found FROM finite)
SELECT
    bin, lo + (hi - lo) * bin / 15 AS bin_start, lo + (hi - lo) * (bin + 1) / 15 AS bin_end,
    count(found) AS trade_count
FROM bins LEFT JOIN placed ON bin = found GROUP BY ALL
