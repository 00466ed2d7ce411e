-- The line that silver keeps for each sensor, folder month and instant.
SELECT sensor_id, year, month, read_at, temperature_c, temperature_f, humidity_percent, object_key
FROM $data_lines
WHERE read_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, year, month, read_at ORDER BY object_key, line_no) = 1
