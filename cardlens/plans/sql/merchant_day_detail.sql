-- merchant_day_detail: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
d AS (
    SELECT merchant, (year(txn_time) * 10000 + month(txn_time) * 100 + day(txn_time))::INTEGER AS day, cc_no, txn_id, txn_time, amount, cc_provider, items, location, notes, status, tags, user_id FROM t WHERE merchant IS NOT NULL
)
SELECT merchant, day, cc_no, txn_id, txn_time, amount, cc_provider, items, location, notes, status, tags, user_id FROM d
