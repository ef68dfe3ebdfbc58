-- count_histogram: reference formulation in DuckDB SQL over the card tables.
WITH t AS (
    SELECT DISTINCT ON (txn_id) * REPLACE (txn_time AT TIME ZONE 'UTC' AS txn_time)
    FROM card_txns
),
b AS (
    SELECT floor((epoch_us(txn_time) - epoch_us(TIMESTAMP '2025-02-01 03:30:05')) / 3600000000)::BIGINT AS i, count(*) AS n
    FROM t WHERE txn_time >= TIMESTAMP '2025-02-01 03:30:05' AND txn_time < TIMESTAMP '2025-02-08 03:30:05'
    GROUP BY 1
),
g AS (SELECT unnest(range(0, 168)) AS i)
SELECT TIMESTAMP '2025-02-01 03:30:05' + g.i * INTERVAL 1 hour AS bucket_start, coalesce(b.n, 0)::BIGINT AS count
FROM g LEFT JOIN b ON g.i = b.i
ORDER BY bucket_start
