-- Cards with alerts by day, ranked by how suspicious they are.
WITH alerts AS (
    WITH t AS (
        SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
        FROM card_txns
    ),
    pm AS (
        SELECT cc_no, date_trunc('minute', txn_time) AS m, count(*) AS n, sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS s
        FROM t GROUP BY 1, 2
    ),
    w AS (
        SELECT a.cc_no, a.m AS minute,
            coalesce(sum(b.n) FILTER (WHERE b.m > a.m - INTERVAL 60 MINUTE), 0)::BIGINT AS hour_count,
            coalesce(sum(b.s) FILTER (WHERE b.m > a.m - INTERVAL 60 MINUTE), 0)::DOUBLE AS hour_amount,
            coalesce(sum(b.n) FILTER (WHERE b.m <= a.m - INTERVAL 60 MINUTE), 0)::BIGINT AS week_count,
            coalesce(sum(b.s) FILTER (WHERE b.m <= a.m - INTERVAL 60 MINUTE), 0)::DOUBLE AS week_amount
        FROM pm a JOIN pm b ON a.cc_no = b.cc_no AND b.m <= a.m AND b.m > a.m - INTERVAL 10140 MINUTE
        GROUP BY 1, 2
    ),
    x AS (
        SELECT *, hour_count > 3 AS count_over_limit, hour_amount > 1000 AS amount_over_limit,
            hour_count >= 2 AND week_count > 0 AND hour_count * 168 > 50 * week_count AS count_over_usual,
            hour_count >= 2 AND week_count > 0 AND hour_amount * 168 > 50 * week_amount AS amount_over_usual
        FROM w
    )
    SELECT * FROM x WHERE count_over_limit OR amount_over_limit OR count_over_usual OR amount_over_usual
), jumps AS (
    WITH t AS (
        SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
        FROM card_txns
    ),
    o AS (
        SELECT txn_id, cc_no, txn_time, country, merchant, amount, lag(txn_id) OVER w AS previous_txn_id,
            lag(txn_time) OVER w AS previous_time, lag(country) OVER w AS previous_country
        FROM t WHERE country <> ''
        WINDOW w AS (PARTITION BY cc_no ORDER BY txn_time, txn_id)
    )
    SELECT * FROM o WHERE previous_country <> country AND txn_time - previous_time <= INTERVAL 60 MINUTE
), u AS (
    SELECT DISTINCT ON (txn_id) txn_id, cc_no, merchant, amount, txn_time AT TIME ZONE 'UTC' AS txn_time FROM card_txns
), signals AS (
    SELECT txn_id, 'velocity' AS signal FROM u JOIN alerts a ON a.cc_no = u.cc_no AND a.minute = date_trunc('minute', u.txn_time)
    UNION SELECT txn_id, 'jump' FROM jumps
    UNION SELECT txn_id, 'blocked' FROM u JOIN blocklist b
        ON b.value = CASE b.kind WHEN 'card' THEN u.cc_no WHEN 'bin' THEN u.cc_no[1:6] WHEN 'merchant' THEN u.merchant END
       AND b.blocked_from AT TIME ZONE 'UTC' <= u.txn_time AND (b.blocked_to IS NULL OR u.txn_time < b.blocked_to AT TIME ZONE 'UTC')
), named AS (
    SELECT CAST(txn_time AS DATE) AS day, cc_no, list_sort(list(DISTINCT signal)) AS signals FROM u JOIN signals USING (txn_id) GROUP BY ALL
), amounts AS (
    SELECT CAST(txn_time AS DATE) AS day, cc_no, count(*) AS flagged, CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS flagged_amount
    FROM u WHERE txn_id IN (SELECT txn_id FROM signals) GROUP BY ALL
)
SELECT day, cc_no, signals, flagged, flagged_amount,
    CAST(row_number() OVER (PARTITION BY day ORDER BY len(signals) DESC, flagged_amount DESC, cc_no) AS INTEGER) AS place
FROM named JOIN amounts USING (day, cc_no)
