-- parse_items: reference formulation in DuckDB SQL over the card tables.
WITH m AS (
    SELECT msg_offset, string_split(value, ';') AS f FROM txn_messages WHERE len(string_split(value, ';')) = 10
),
pairs AS (
    SELECT msg_offset,
        list_filter(
            list_transform(string_split(f[8], ','), lambda x: CASE WHEN instr(x, '->') > 0 THEN
                {'k': x[1:instr(x, '->') - 1], 'v': x[instr(x, '->') + 2:]} END),
            lambda e: e IS NOT NULL AND regexp_full_match(e.v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS kv
    FROM m
),
items AS (
    SELECT msg_offset,
        list_filter(kv, lambda e, i: NOT list_contains(list_transform(kv[i + 1:], lambda y: y.k), e.k)) AS kv
    FROM pairs
)
SELECT msg_offset,
    CASE WHEN len(kv) > 0 THEN map_from_entries(list_transform(kv, lambda e: {'key': e.k, 'value': CAST(e.v AS DOUBLE)})) END AS items
FROM items
