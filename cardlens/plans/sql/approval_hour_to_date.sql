-- approval_hour_to_date: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
mc AS (
    SELECT time_bucket(INTERVAL 1 minute, txn_time) AS time, count(*)::BIGINT AS ttl_txn_min,
        count_if(coalesce(lower(trim(status)) = 'approved', false))::BIGINT AS approved_txn_min
    FROM t GROUP BY 1
)
SELECT time, year(time)::INTEGER AS year, month(time)::INTEGER AS month, day(time)::INTEGER AS day,
    hour(time)::INTEGER AS hour, minute(time)::INTEGER AS minute, ttl_txn_min, approved_txn_min,
    CASE WHEN ttl_txn_min > 0 THEN approved_txn_min::DOUBLE / ttl_txn_min * 100.0 ELSE 0.0 END AS approved_rate_min,
    ttl_txn_hr, approved_txn_hr,
    CASE WHEN ttl_txn_hr > 0 THEN approved_txn_hr::DOUBLE / ttl_txn_hr * 100.0 ELSE 0.0 END AS approved_rate_hr
FROM (
    SELECT *, sum(ttl_txn_min) OVER w::BIGINT AS ttl_txn_hr, sum(approved_txn_min) OVER w::BIGINT AS approved_txn_hr
    FROM mc
    WINDOW w AS (PARTITION BY date_trunc('hour', time) ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
