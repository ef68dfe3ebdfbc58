-- amount_by_merchant: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT merchant AS value, sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount
FROM t WHERE merchant IS NOT NULL
GROUP BY 1 ORDER BY total_amount DESC, value LIMIT 10
