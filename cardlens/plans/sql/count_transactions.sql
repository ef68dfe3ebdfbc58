-- count_transactions: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT count(*)::BIGINT AS n FROM t
WHERE txn_time BETWEEN TIMESTAMP '2025-02-01 00:00:00' AND TIMESTAMP '2025-02-07 23:59:59.999'
