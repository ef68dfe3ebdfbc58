-- card_status_counts_in_last: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT upper(trim(status)) AS status, count(*)::BIGINT AS count FROM t
WHERE status IS NOT NULL AND starts_with(cc_no, '4123') AND txn_time >= TIMESTAMP '2025-02-01 00:00:00'
GROUP BY 1
