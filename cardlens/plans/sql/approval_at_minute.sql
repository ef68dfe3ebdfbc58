-- approval_at_minute: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
h AS (
    SELECT count_if(txn_time >= TIMESTAMP '2025-02-14 12:34:00')::BIGINT AS ttl_txn_min,
        count_if(txn_time >= TIMESTAMP '2025-02-14 12:34:00' AND coalesce(lower(trim(status)) = 'approved', false))::BIGINT AS approved_txn_min,
        count(*)::BIGINT AS ttl_txn_hr, count_if(coalesce(lower(trim(status)) = 'approved', false))::BIGINT AS approved_txn_hr
    FROM t WHERE txn_time >= TIMESTAMP '2025-02-14 12:00:00' AND txn_time < TIMESTAMP '2025-02-14 12:35:00'
)
SELECT TIMESTAMP '2025-02-14 12:34:00' AS time, ttl_txn_min, approved_txn_min,
    CASE WHEN ttl_txn_min > 0 THEN approved_txn_min::DOUBLE / ttl_txn_min * 100.0 ELSE 0.0 END AS approved_rate_min, ttl_txn_hr, approved_txn_hr,
    CASE WHEN ttl_txn_hr > 0 THEN approved_txn_hr::DOUBLE / ttl_txn_hr * 100.0 ELSE 0.0 END AS approved_rate_hr
FROM h
