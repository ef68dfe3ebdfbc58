-- Approved transactions that each screening rule would have hit, and how many of them were disputed as fraud.
WITH tx AS (
  SELECT DISTINCT txn_id, cc_no, txn_time, amount, country, status FROM card_txns
), tested AS (
  SELECT t.*, t.txn_id IN (SELECT txn_id FROM chargebacks WHERE lower(trim(reason)) = 'fraud' AND txn_id IS NOT NULL) AS fraud,
         (SELECT count(*) FROM tx e WHERE e.cc_no = t.cc_no AND e.txn_time < t.txn_time AND e.txn_time >= t.txn_time - INTERVAL 60 MINUTE) AS recent
  FROM tx t WHERE lower(trim(status)) = 'approved'
), hits AS (
  SELECT *, coalesce(amount >= 200, false) AS large, hour(txn_time AT TIME ZONE 'UTC') < 7 AS night, coalesce(country <> 'US', false) AS abroad,
         recent >= 2 AS burst
  FROM tested
), counted AS (
  SELECT *, large::INT + night::INT + abroad::INT + burst::INT AS n FROM hits
), by_rule AS (
  SELECT 'large' AS rule, * FROM counted WHERE large UNION ALL SELECT 'night', * FROM counted WHERE night
  UNION ALL SELECT 'abroad', * FROM counted WHERE abroad UNION ALL SELECT 'burst', * FROM counted WHERE burst
  UNION ALL SELECT 'any', * FROM counted WHERE n > 0
)
SELECT r.rule, count(txn_id) AS hits, count(*) FILTER (fraud) AS fraud_hits,
       CASE WHEN r.rule <> 'any' THEN count(*) FILTER (fraud AND n = 1) END AS fraud_alone,
       coalesce(round(sum(amount) FILTER (fraud), 2), 0.0) AS fraud_amount, coalesce(round(sum(amount) FILTER (NOT fraud), 2), 0.0) AS good_amount,
       count(*) FILTER (fraud) / nullif(count(txn_id), 0) AS precision,
       count(*) FILTER (fraud) / nullif((SELECT count(*) FROM tested WHERE fraud), 0) AS recall
FROM (VALUES ('large'), ('night'), ('abroad'), ('burst'), ('any')) r(rule) LEFT JOIN by_rule b ON b.rule = r.rule
GROUP BY r.rule
