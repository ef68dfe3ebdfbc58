-- card_velocity: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
pm AS (
    SELECT cc_no, floor(epoch_us(txn_time) / 60000000)::BIGINT AS m, count(*) AS n,
        sum(CAST(amount AS DECIMAL(18,2))) AS s
    FROM t GROUP BY 1, 2
)
SELECT a.cc_no, make_timestamp(a.m * 60000000) AS time, a.n::BIGINT AS txn_min, a.s::DOUBLE AS amount_min,
    sum(b.n) FILTER (WHERE b.m > a.m - 60)::BIGINT AS txn_60m,
    sum(b.s) FILTER (WHERE b.m > a.m - 60)::DOUBLE AS amount_60m,
    sum(b.n)::BIGINT AS txn_24h, sum(b.s)::DOUBLE AS amount_24h
FROM pm a JOIN pm b ON a.cc_no = b.cc_no AND b.m <= a.m AND b.m > a.m - 1440
GROUP BY a.cc_no, a.m, a.n, a.s
