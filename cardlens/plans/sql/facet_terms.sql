-- facet_terms: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
w AS (SELECT txn_id, unnest(list_distinct(regexp_extract_all(lower(merchant), '[\p{L}\p{N}_]+(?:[''.][\p{L}\p{N}_]+)*'))) AS term FROM t WHERE merchant IS NOT NULL)
SELECT term, count(*)::BIGINT AS count FROM w GROUP BY term ORDER BY count DESC, term LIMIT 50
