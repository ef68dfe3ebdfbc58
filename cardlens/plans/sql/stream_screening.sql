-- Valid messages, each transaction as first delivered, with all that rejects it.
WITH parts AS (
  SELECT msg_offset, string_split(value, ';') AS f FROM txn_messages
), valid AS (
  SELECT msg_offset, f[4] AS txn_id, f[1] AS cc_no, f[5] AS merchant, TRY_CAST(f[3] AS TIMESTAMP) AS txn_time,
         TRY_CAST(f[9] AS DOUBLE) AS amount, TRY_CAST(f[10] AS INTEGER) AS score
  FROM parts
  WHERE len(f) = 10 AND regexp_full_match(f[1], '[0-9]{16}')
    AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}') AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL
), first AS (
  SELECT * FROM valid v WHERE msg_offset = (SELECT min(msg_offset) FROM valid w WHERE w.txn_id = v.txn_id)
), reasons AS (
  SELECT DISTINCT t.txn_id, b.kind AS reason FROM first t JOIN blocklist b
    ON b.value = CASE b.kind WHEN 'card' THEN t.cc_no WHEN 'bin' THEN t.cc_no[1:6] WHEN 'merchant' THEN t.merchant END
   AND b.blocked_from AT TIME ZONE 'UTC' <= t.txn_time AND (b.blocked_to IS NULL OR t.txn_time < b.blocked_to AT TIME ZONE 'UTC')
  UNION SELECT txn_id, 'score' FROM first WHERE score < 5
  UNION SELECT txn_id, 'amount' FROM first WHERE amount >= 200 AND score < 20
), listed AS (
  SELECT txn_id, list_sort(list(reason)) AS reasons FROM reasons GROUP BY txn_id
)
SELECT txn_id, cc_no, merchant, txn_time, amount, score, CASE WHEN reasons IS NULL THEN 'APPROVED' ELSE 'REJECTED' END AS status,
       coalesce(reasons, []) AS reasons
FROM first LEFT JOIN listed USING (txn_id)
