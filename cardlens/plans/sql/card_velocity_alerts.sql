-- card_velocity_alerts: reference formulation in DuckDB SQL over the card tables.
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
