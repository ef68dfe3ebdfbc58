-- compact_closed_days: reference formulation in DuckDB SQL over the card tables.
WITH r AS (
    SELECT * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time) FROM card_txns
)
SELECT cc_no, year, month, day, txn_time, amount, cc_provider, country, date_text, hour, items, location, merchant, min, notes, status, tags, txn_id, user_id, CAST(txn_time AS DATE) AS txn_date FROM r
WHERE txn_time < TIMESTAMP '2025-02-01 00:00:00'
