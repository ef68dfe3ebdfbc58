-- Each dispute with the one transaction that it can be about: by id, else by card, amount in cents and day.
WITH tx AS (
  SELECT DISTINCT txn_id, cc_no, merchant, txn_time, amount, CAST(txn_time AT TIME ZONE 'UTC' AS DATE) AS day FROM card_txns
), pairs AS (
  SELECT c.case_id, t.txn_id, t.merchant, t.txn_time, t.amount
  FROM chargebacks c JOIN tx t ON t.txn_id = c.txn_id
  UNION ALL
  SELECT c.case_id, t.txn_id, t.merchant, t.txn_time, t.amount
  FROM chargebacks c JOIN tx t ON t.cc_no = c.cc_no AND t.day = c.purchase_day AND round(t.amount * 100) = round(c.amount * 100)
  WHERE c.txn_id IS NULL OR c.txn_id NOT IN (SELECT txn_id FROM tx)
), counted AS (
  SELECT case_id, count(*) AS n, any_value(txn_id) AS id, any_value(merchant) AS merchant, any_value(txn_time) AS txn_time,
         any_value(amount) AS amount
  FROM pairs GROUP BY case_id
), cases AS (
  SELECT c.case_id, c.received_time, coalesce(n, 0) AS n, CASE WHEN n = 1 THEN id END AS id, CASE WHEN n = 1 THEN merchant END AS merchant,
         CASE WHEN n = 1 THEN p.txn_time END AS txn_time, CASE WHEN n = 1 THEN p.amount END AS amount
  FROM chargebacks c LEFT JOIN counted p USING (case_id)
)
SELECT case_id, CASE WHEN n = 1 THEN 'matched' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS outcome, id AS matched_txn_id,
       merchant, txn_time AT TIME ZONE 'UTC' AS txn_time, amount AS txn_amount,
       id IS NOT NULL AND EXISTS (SELECT 1 FROM cases b WHERE b.id = a.id
                                  AND (b.received_time, b.case_id) < (a.received_time, a.case_id)) AS disputed_before
FROM cases a
