-- declined_transactions: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT cc_no, year, month, day, txn_time, amount, cc_provider, country, date_text, hour, items, location, merchant, min, notes, status, tags, txn_id, user_id
FROM t
WHERE NOT coalesce(lower(trim(status)) = 'approved', false)
