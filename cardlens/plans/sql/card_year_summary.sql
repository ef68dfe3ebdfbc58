-- card_year_summary: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
bc AS (
    SELECT cc_no FROM t GROUP BY cc_no ORDER BY count(*) DESC, cc_no LIMIT 1
)
SELECT cc_no, year(txn_time)::INTEGER AS year, sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE / count(amount) AS avg_amount, count(*)::BIGINT AS total_count
FROM t WHERE cc_no = (SELECT cc_no FROM bc) AND year(txn_time) = 2025
GROUP BY 1, 2
