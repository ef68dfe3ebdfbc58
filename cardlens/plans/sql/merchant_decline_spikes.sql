-- merchant_decline_spikes: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
hh AS (
    SELECT merchant, floor(epoch_us(txn_time) / 3600000000)::BIGINT AS h, count(*) AS txns,
        count_if(NOT coalesce(lower(trim(status)) = 'approved', false)) AS declines
    FROM t WHERE merchant IS NOT NULL GROUP BY 1, 2
),
b AS (
    SELECT a.merchant, a.h, a.txns, a.declines,
        coalesce(sum(p.txns), 0) AS base_txns, coalesce(sum(p.declines), 0) AS base_declines
    FROM hh a LEFT JOIN hh p ON p.merchant = a.merchant AND p.h < a.h AND p.h >= a.h - 168
    GROUP BY a.merchant, a.h, a.txns, a.declines
),
r AS (
    SELECT *, declines::DOUBLE / txns * 100.0 AS decline_rate,
        CASE WHEN base_txns > 0 THEN base_declines::DOUBLE / base_txns * 100.0 END AS baseline_rate
    FROM b
)
SELECT merchant, make_timestamp(h * 3600000000) AS hour, txns::BIGINT AS txns, declines::BIGINT AS declines,
    decline_rate, baseline_rate,
    coalesce(txns >= 5 AND base_txns >= 20 AND decline_rate >= baseline_rate + 20.0, false) AS spike
FROM r
