-- value_series: reference formulation in DuckDB SQL over the card tables.
SELECT read_time AT TIME ZONE 'UTC' AS time, value FROM sensor_readings ORDER BY time
