-- The views that the cross-checks build on. Times are epoch milliseconds until they are output.
WITH documents AS (
    SELECT *, trim(raw_line, E' \t\r\n') = '' AS blank, TRY_CAST(raw_line AS JSON) AS document
    FROM trade_lines
), listed_lines AS (
    SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN document -> '$[*]' ELSE [document] END AS items
    FROM documents WHERE NOT blank
), judged_lines AS (
    SELECT *, len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0 AS only_objects
    FROM listed_lines
), line_items AS (
    SELECT line_id, batch_no, unnest(CASE WHEN only_objects THEN items ELSE [NULL::JSON] END) AS item
    FROM judged_lines
), decoded AS (
    SELECT
        line_id, item, batch_no, item ->> 'ev' AS ev, item ->> 'pair' AS pair, item ->> 'i' AS i,
        CASE WHEN json_type(item -> 'p') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (item ->> 'p') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
             THEN TRY_CAST(item ->> 'p' AS DOUBLE) END AS p,
        CASE WHEN json_type(item -> 's') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  OR (item ->> 's') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
             THEN TRY_CAST(item ->> 's' AS DOUBLE) END AS s,
        CASE WHEN json_type(item -> 't') LIKE '%BIGINT' THEN TRY_CAST(item ->> 't' AS BIGINT) END AS t,
        CASE WHEN json_type(item -> 'r') LIKE '%BIGINT' THEN TRY_CAST(item ->> 'r' AS BIGINT) END AS r,
        CASE WHEN json_type(item -> 'x') LIKE '%BIGINT' THEN TRY_CAST(item ->> 'x' AS INTEGER) END AS x,
        CASE WHEN regexp_full_match((item -> 'c')::VARCHAR, '\[((-?\d+|null),?)*\]')
             THEN TRY_CAST((item -> 'c')::VARCHAR AS INTEGER[]) END AS c
    FROM line_items
), every_source AS NOT MATERIALIZED (
    SELECT 'feed' AS source, ev, pair, p, s, t, c, i, x, r, batch_no FROM trade_messages
    UNION ALL SELECT 'lines', ev, pair, p, s, t, c, i, x, r, batch_no FROM decoded
    UNION ALL SELECT 'backfill', ev, pair, p, s, t, c, i, x, r, NULL FROM backfill_messages
), judged AS NOT MATERIALIZED (
    SELECT
        *,
        coalesce(p > 0, false) AS valid_price,
        coalesce(s > 0, false) AS valid_size,
        coalesce(t BETWEEN -62135596800000 AND 253402300799999, false) AS valid_trade_time,
        coalesce(ev = 'XT', false) AS valid_event_type,
        valid_price AND valid_size AND valid_trade_time AND valid_event_type AS is_clean,
        is_clean AND isfinite(p) AND isfinite(s) AND pair IS NOT NULL AS is_trade,
        coalesce(x IS NOT NULL AND pair IS NOT NULL AND i <> '', false) AS has_identity,
        CASE WHEN NOT valid_price THEN 'Invalid price' WHEN NOT valid_size THEN 'Invalid size'
             WHEN NOT valid_trade_time THEN 'Missing trade time'
             WHEN NOT valid_event_type THEN 'Unexpected event type' END AS reason,
        CASE WHEN valid_trade_time THEN epoch_ms(t) END AS trade_time,
        CASE WHEN valid_trade_time THEN floor(t / 60000)::BIGINT * 60000 END AS minute,
        CASE WHEN valid_trade_time THEN floor(t / 3600000)::BIGINT * 3600000 END AS hour,
        trade_time::DATE AS day,
        -- Through text, because it is the shortest decimal form that is rounded.
        round(TRY_CAST((p * s)::VARCHAR AS DECIMAL(38, 18)), 2) AS cents,
        coalesce(cents::VARCHAR::DOUBLE, p * s) AS usd,
        {'t': t, 'named': i IS NOT NULL, 'i': coalesce(i, ''), 'p': p} AS position
    FROM every_source
), messages AS (SELECT * FROM judged WHERE source = 'feed'
), clean AS (SELECT * FROM messages WHERE is_clean
), trades AS (SELECT * FROM messages WHERE is_trade
), backfill AS (SELECT * FROM judged WHERE source = 'backfill' AND is_clean AND has_identity
), landed AS (SELECT * FROM judged WHERE source = 'lines'
), landed_clean AS (
    SELECT *, max(t) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000 AS watermark
    FROM landed WHERE is_clean
), landed_candles AS (
    SELECT
        epoch_ms(minute) AS candle_start, epoch_ms(minute + 60000) AS candle_end,
        min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close,
        sum(s) AS volume_btc, sum(usd) AS volume_usd, count(*) AS trade_count,
        count(*) FILTER (minute + 60000 <= watermark) AS late_count,
        minute + 60000 <= (SELECT max(t) - 120000 FROM landed_clean) AS closed
    FROM landed_clean GROUP BY minute
), minutes AS (
    SELECT
        pair, minute, min(position).p AS open, max(p) AS high, min(p) AS low, max(position).p AS close,
        sum(s) AS volume, sum(usd) AS volume_usd, count(*) AS trade_count, sum(p * s) AS turnover
    FROM trades GROUP BY ALL
), hour_medians AS (
    SELECT pair, hour, count(*) AS n, list(p ORDER BY p)[(count(*) + 1) // 2] AS median
    FROM trades GROUP BY ALL
), notices AS (
    SELECT * FROM trade_corrections WHERE kind IN ('amend', 'cancel')
    QUALIFY row_number() OVER (PARTITION BY x, pair, i ORDER BY issued_at DESC, correction_id DESC) = 1
), all_corrected AS NOT MATERIALIZED (
    SELECT
        m.*, n.correction_id, n.kind,
        coalesce(if(kind = 'amend', new_ev, NULL), ev) AS ev2, coalesce(if(kind = 'amend', new_p, NULL), p) AS p2,
        coalesce(if(kind = 'amend', new_s, NULL), s) AS s2, coalesce(if(kind = 'amend', new_t, NULL), t) AS t2,
        CASE WHEN t2 BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(t2) END AS trade_time2,
        coalesce(ev2 = 'XT' AND p2 > 0 AND s2 > 0 AND trade_time2 IS NOT NULL, false)
            AND kind IS DISTINCT FROM 'cancel' AS is_clean2,
        coalesce(round(TRY_CAST((p2 * s2)::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE, p2 * s2) AS usd2
    FROM judged m LEFT JOIN notices n ON m.x = n.x AND m.pair = n.pair AND m.i = n.i
), corrected AS (
    SELECT * FROM all_corrected WHERE source = 'feed'
)
