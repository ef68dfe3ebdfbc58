-- read_messages: reference formulation in DuckDB SQL over the card tables.
SELECT msg_offset, topic_partition, arrival_time AT TIME ZONE 'UTC' AS arrival_time, value
FROM txn_messages
