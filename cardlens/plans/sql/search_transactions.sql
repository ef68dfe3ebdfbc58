-- search_transactions: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT cc_no, year, month, day, txn_time, amount, cc_provider, country, date_text, hour, items, location, merchant, min, notes, status, tags, txn_id, user_id
FROM t
WHERE merchant IS NOT NULL AND list_contains(regexp_extract_all(lower(merchant), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'), 'market')
  AND amount BETWEEN 100 AND 500 AND lower(trim(status)) = 'approved'
  AND txn_time BETWEEN TIMESTAMP '2025-02-01 00:00:00' AND TIMESTAMP '2025-02-28 23:59:59.999'
