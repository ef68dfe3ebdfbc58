-- declined_series_by_merchant: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT date_trunc('day', txn_time) AS bucket_start, merchant, sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount
FROM t WHERE NOT coalesce(lower(trim(status)) = 'approved', false) AND merchant IS NOT NULL GROUP BY 1, 2
