WITH returns AS (
    SELECT now.pair, now.hour, ln(now.median / before.median) AS value
    FROM hour_medians now JOIN hour_medians before ON now.pair = before.pair AND now.hour = before.hour + 3600000
    WHERE now.pair IN (SELECT pair FROM pairs)
)
SELECT
    a.pair AS pair_a, b.pair AS pair_b, count(*) AS common_hours,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.pair < b.pair
GROUP BY a.pair, b.pair HAVING count(*) >= 12
