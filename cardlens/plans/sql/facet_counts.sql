-- facet_counts: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT cc_provider AS value, count(*)::BIGINT AS count FROM t
WHERE cc_provider IS NOT NULL AND cc_provider <> ''
GROUP BY 1 ORDER BY count DESC, value
