-- card_rollup_refresh: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT 'hour' AS grain, cc_no, (year(txn_time) * 1000000 + month(txn_time) * 10000 + day(txn_time) * 100 + hour(txn_time))::INTEGER AS period,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE / count(amount) AS avg_amount, count(*)::BIGINT AS total_count
FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'day' AS grain, cc_no, (year(txn_time) * 10000 + month(txn_time) * 100 + day(txn_time))::INTEGER AS period,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE / count(amount) AS avg_amount, count(*)::BIGINT AS total_count
FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'month' AS grain, cc_no, (year(txn_time) * 100 + month(txn_time))::INTEGER AS period,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE / count(amount) AS avg_amount, count(*)::BIGINT AS total_count
FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'year' AS grain, cc_no, year(txn_time)::INTEGER AS period,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount,
    sum(CAST(amount AS DECIMAL(18,2)))::DOUBLE / count(amount) AS avg_amount, count(*)::BIGINT AS total_count
FROM t GROUP BY 1, 2, 3
