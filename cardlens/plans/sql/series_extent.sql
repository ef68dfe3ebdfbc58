-- series_extent: reference formulation in DuckDB SQL over the card tables.
SELECT min(read_time) AT TIME ZONE 'UTC' AS first_time, max(read_time) AT TIME ZONE 'UTC' AS last_time,
    floor(min(value))::BIGINT AS min_floor, ceil(max(value))::BIGINT AS max_ceil
FROM sensor_readings
