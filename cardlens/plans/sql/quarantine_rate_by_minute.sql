-- quarantine_rate_by_minute: reference formulation in DuckDB SQL over the message log.
WITH m AS (
    SELECT arrival_time, value, string_split(value, ';') AS f FROM txn_messages
),
c AS (
    SELECT *,
        value IS NULL OR len(f) <> 10 OR NOT regexp_full_match(f[1], '[0-9]{16}')
        OR NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}')
        OR TRY_CAST(f[3] AS TIMESTAMP) IS NULL
        OR NOT regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        OR NOT regexp_full_match(f[10], '[+-]?[0-9]+') OR TRY_CAST(f[10] AS INTEGER) IS NULL AS bad
    FROM m
)
SELECT make_timestamp(floor(epoch_us(arrival_time) / 60000000)::BIGINT * 60000000) AS time,
    count(*)::BIGINT AS messages, count_if(coalesce(bad, true))::BIGINT AS bad,
    count_if(coalesce(bad, true))::DOUBLE / count(*) * 100.0 AS bad_rate
FROM c GROUP BY 1
