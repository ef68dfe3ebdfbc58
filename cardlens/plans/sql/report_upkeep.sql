-- Spending by card and period and by merchant and day, from all valid messages at once.
WITH parts AS (
  SELECT msg_offset, CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS batch, string_split(value, ';') AS f FROM txn_messages
), valid AS (
  SELECT msg_offset, batch, f[4] AS txn_id, f[1] AS cc_no, f[5] AS merchant, TRY_CAST(f[3] AS TIMESTAMP) AS t,
         TRY_CAST(f[9] AS DOUBLE) AS amount
  FROM parts
  WHERE len(f) = 10 AND regexp_full_match(f[1], '[0-9]{16}')
    AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}') AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[10], '[+-]?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL
), counted AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY batch, msg_offset) = 1
), named AS (
  SELECT 'card_hour' AS report, cc_no AS name, strftime(t, '%Y%m%d%H') AS period, amount, batch FROM counted
  UNION ALL SELECT 'card_day', cc_no, strftime(t, '%Y%m%d'), amount, batch FROM counted
  UNION ALL SELECT 'card_month', cc_no, strftime(t, '%Y%m'), amount, batch FROM counted
  UNION ALL SELECT 'card_year', cc_no, strftime(t, '%Y'), amount, batch FROM counted
  UNION ALL SELECT 'merchant_day', merchant, strftime(t, '%Y%m%d'), amount, batch FROM counted
)
SELECT report, name, CAST(period AS INTEGER) AS period, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, count(*) AS total_count, max(batch) AS updated_on
FROM named GROUP BY ALL
