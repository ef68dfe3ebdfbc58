-- Merchants by the share of their cards that were misused within 30 days after.
WITH fraud AS (
  SELECT t.cc_no, min(t.txn_time) AS first_fraud FROM card_txns t
  WHERE t.txn_id IN (SELECT txn_id FROM chargebacks WHERE lower(trim(reason)) = 'fraud') GROUP BY t.cc_no
), visits AS (
  SELECT merchant, count(DISTINCT t.cc_no) AS cards, count(DISTINCT CASE
    WHEN t.txn_time < first_fraud AND t.txn_time >= first_fraud - INTERVAL 720 HOUR THEN t.cc_no END) AS exposed
  FROM card_txns t LEFT JOIN fraud USING (cc_no) WHERE merchant IS NOT NULL GROUP BY merchant
)
SELECT merchant, cards, exposed, exposed / cards AS share,
       (exposed / cards) / nullif((SELECT count(*) FROM fraud) / (SELECT count(DISTINCT cc_no) FROM card_txns), 0) AS lift
FROM visits
