-- Each sensor's latest staged reading and its number of staged readings.
SELECT sensor_id, t AS read_at_utc, f AS temperature_f, h AS humidity_percent,
       count(*) OVER (PARTITION BY sensor_id) AS total_readings
FROM $staged_values
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY t DESC, h DESC, f DESC NULLS LAST) = 1
