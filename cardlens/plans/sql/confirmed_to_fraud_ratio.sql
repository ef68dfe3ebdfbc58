-- confirmed_to_fraud_ratio: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
f AS (
    SELECT coalesce(lower(trim(status)) = 'approved', false) AS ok, coalesce(list_contains(list_transform(tags, lambda x: lower(x)), 'fraudulent'), false) AS fraud
    FROM t WHERE txn_time >= TIMESTAMP '2025-02-28 00:00:00'
)
SELECT count_if(ok AND NOT fraud)::BIGINT AS confirmed, count_if(fraud)::BIGINT AS fraudulent,
    CASE WHEN count_if(fraud) > 0 THEN count_if(ok AND NOT fraud)::DOUBLE / count_if(fraud) END AS ratio
FROM f
