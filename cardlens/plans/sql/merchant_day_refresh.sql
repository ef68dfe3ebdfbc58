-- merchant_day_refresh: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
d AS (
    SELECT merchant, (year(txn_time) * 10000 + month(txn_time) * 100 + day(txn_time))::INTEGER AS day, cc_no, txn_id, txn_time, amount, cc_provider, items, location, notes, status, tags, user_id FROM t WHERE merchant IS NOT NULL
),
tot AS (
    SELECT merchant, day, sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    count(*)::BIGINT AS total_count FROM d GROUP BY merchant, day
)
SELECT d.merchant, d.day, cc_no, txn_id, txn_time, amount, cc_provider, items, location, notes, status, tags, user_id, total_amount, min_amount, max_amount, total_count
FROM d JOIN tot ON d.merchant = tot.merchant AND d.day = tot.day
