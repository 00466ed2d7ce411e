SELECT DISTINCT poll_id, sensor_id, polled_at AS read_at, temperature_c, temperature_c * 9 / 5 + 32 AS temperature_f,
       humidity_percent
FROM sensor_polls
WHERE error_text IS NULL
