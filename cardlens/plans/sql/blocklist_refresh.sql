-- Blocked periods of each kind and value, with reported cards, merged where they overlap or touch.
WITH periods AS (
  SELECT kind, value, blocked_from AS a, coalesce(blocked_to, TIMESTAMPTZ '9999-01-01 00:00:00+00') AS b, 1 AS entry FROM blocklist
  WHERE blocked_to IS NULL OR blocked_to > blocked_from
  UNION ALL
  SELECT 'card', cc_no, received_time, TIMESTAMPTZ '9999-01-01 00:00:00+00', 0 FROM chargebacks WHERE lower(trim(reason)) = 'fraud'
), starts AS (
  -- A period begins a merged one if no other reaches or covers its begin.
  SELECT DISTINCT kind, value, a FROM periods p
  WHERE NOT EXISTS (SELECT 1 FROM periods q WHERE q.kind = p.kind AND q.value = p.value AND q.a < p.a AND q.b >= p.a)
), placed AS (
  SELECT p.*, (SELECT max(s.a) FROM starts s WHERE s.kind = p.kind AND s.value = p.value AND s.a <= p.a) AS start FROM periods p
)
SELECT kind, value, start AT TIME ZONE 'UTC' AS blocked_from,
       nullif(max(b), TIMESTAMPTZ '9999-01-01 00:00:00+00') AT TIME ZONE 'UTC' AS blocked_to,
       CAST(sum(entry) AS BIGINT) AS entries, CAST(sum(1 - entry) AS BIGINT) AS disputes
FROM placed GROUP BY kind, value, start
