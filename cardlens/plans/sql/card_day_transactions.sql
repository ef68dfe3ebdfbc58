-- card_day_transactions: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
bc AS (
    SELECT cc_no FROM t GROUP BY cc_no ORDER BY count(*) DESC, cc_no LIMIT 1
)
SELECT cc_no, year, month, day, txn_time, amount, cc_provider, country, date_text, hour, items, location, merchant, min, notes, status, tags, txn_id, user_id FROM t
WHERE cc_no = (SELECT cc_no FROM bc)
  AND txn_time >= TIMESTAMP '2025-02-14 00:00:00' AND txn_time < TIMESTAMP '2025-02-15 00:00:00'
ORDER BY txn_time DESC, txn_id
