-- approval_by_minute_filled: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
mc AS (
    SELECT time_bucket(INTERVAL 1 minute, txn_time) AS time, count(*)::BIGINT AS ttl_txn_min,
        count_if(coalesce(lower(trim(status)) = 'approved', false))::BIGINT AS approved_txn_min
    FROM t GROUP BY 1
),
g AS (SELECT unnest(generate_series(TIMESTAMP '2025-02-10 00:00:00', TIMESTAMP '2025-02-10 23:59:00', INTERVAL 1 minute)) AS time)
SELECT g.time, coalesce(ttl_txn_min, 0)::BIGINT AS ttl_txn_min, coalesce(approved_txn_min, 0)::BIGINT AS approved_txn_min,
    CASE WHEN coalesce(ttl_txn_min, 0) > 0 THEN coalesce(approved_txn_min, 0)::DOUBLE / coalesce(ttl_txn_min, 0) * 100.0 ELSE 0.0 END AS approved_rate_min
FROM g LEFT JOIN mc ON g.time = mc.time
ORDER BY g.time
