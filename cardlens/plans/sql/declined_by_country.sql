-- declined_by_country: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT country AS value, count(*)::BIGINT AS count
FROM t WHERE NOT coalesce(lower(trim(status)) = 'approved', false) AND country IS NOT NULL AND country <> ''
GROUP BY 1 ORDER BY count DESC, value LIMIT 100
