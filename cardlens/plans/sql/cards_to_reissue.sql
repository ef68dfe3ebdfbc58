-- Cards used at suspect merchants in the 30 days before February 2025 and not misused by then.
WITH tx AS (
  SELECT * FROM card_txns WHERE txn_time < TIMESTAMPTZ '2025-02-01 00:00:00+00'
), fraud AS (
  SELECT cc_no, min(txn_time) AS first_fraud FROM tx
  WHERE txn_id IN (SELECT txn_id FROM chargebacks WHERE lower(trim(reason)) = 'fraud' AND received_time < TIMESTAMPTZ '2025-02-01 00:00:00+00')
  GROUP BY cc_no
), visits AS (
  SELECT merchant, count(DISTINCT tx.cc_no) AS cards, count(DISTINCT CASE
    WHEN txn_time < first_fraud AND txn_time >= first_fraud - INTERVAL 720 HOUR THEN tx.cc_no END) AS exposed
  FROM tx LEFT JOIN fraud USING (cc_no) WHERE merchant IS NOT NULL GROUP BY merchant
), suspect AS (
  SELECT merchant, exposed, (exposed / cards) / nullif((SELECT count(*) FROM fraud) / (SELECT count(DISTINCT cc_no) FROM tx), 0) AS lift
  FROM visits
)
SELECT cc_no, list_sort(list(DISTINCT merchant)) AS merchants, max(txn_time) AT TIME ZONE 'UTC' AS last_visit, max(lift) AS max_lift
FROM tx JOIN suspect USING (merchant)
WHERE exposed >= 5 AND lift >= 2 AND txn_time >= TIMESTAMPTZ '2025-01-02 00:00:00+00' AND cc_no NOT IN (SELECT cc_no FROM fraud)
GROUP BY cc_no
