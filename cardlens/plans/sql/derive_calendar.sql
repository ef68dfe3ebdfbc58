-- derive_calendar: reference formulation in DuckDB SQL over the card tables.
WITH r AS (
    SELECT * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time) FROM card_txns
)
SELECT txn_id, txn_time, year(txn_time)::INTEGER AS year, month(txn_time)::INTEGER AS month,
    day(txn_time)::INTEGER AS day, hour(txn_time)::INTEGER AS hour, minute(txn_time)::INTEGER AS min,
    strftime(txn_time, '%Y%m%d') AS date_text, CAST(txn_time AS DATE) AS txn_date
FROM r
