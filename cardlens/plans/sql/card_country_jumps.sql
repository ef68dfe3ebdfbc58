-- card_country_jumps: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
o AS (
    SELECT txn_id, cc_no, txn_time, country, merchant, amount, lag(txn_id) OVER w AS previous_txn_id,
        lag(txn_time) OVER w AS previous_time, lag(country) OVER w AS previous_country
    FROM t WHERE country <> ''
    WINDOW w AS (PARTITION BY cc_no ORDER BY txn_time, txn_id)
)
SELECT * FROM o WHERE previous_country <> country AND txn_time - previous_time <= INTERVAL 60 MINUTE
