-- rows_per_group: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT merchant AS grp, txn_id, txn_time, amount FROM t WHERE merchant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY txn_time DESC, txn_id) <= 50
