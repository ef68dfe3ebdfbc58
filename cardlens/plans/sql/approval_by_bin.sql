-- approval_by_bin: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
)
SELECT substr(cc_no, 1, 6) AS bin, count(*)::BIGINT AS total, count_if(coalesce(lower(trim(status)) = 'approved', false))::BIGINT AS approved,
    CASE WHEN count(*) > 0 THEN count_if(coalesce(lower(trim(status)) = 'approved', false))::DOUBLE / count(*) * 100.0 ELSE 0.0 END AS approved_rate
FROM t GROUP BY 1
