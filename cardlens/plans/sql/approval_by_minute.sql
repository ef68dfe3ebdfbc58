-- approval_by_minute: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
mc AS (
    SELECT time_bucket(INTERVAL 1 minute, txn_time) AS time, count(*)::BIGINT AS ttl_txn_min,
        count_if(coalesce(lower(trim(status)) = 'approved', false))::BIGINT AS approved_txn_min
    FROM t GROUP BY 1
)
SELECT time, ttl_txn_min, approved_txn_min, CASE WHEN ttl_txn_min > 0 THEN approved_txn_min::DOUBLE / ttl_txn_min * 100.0 ELSE 0.0 END AS approved_rate_min
FROM mc
