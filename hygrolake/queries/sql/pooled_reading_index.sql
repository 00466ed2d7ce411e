SELECT row_number() OVER (ORDER BY t, sensor_id, c, f NULLS LAST, h) AS reading_no, sensor_id, t AS read_at_utc,
       c AS temperature_c, f AS temperature_f, h AS humidity_percent
FROM $staged_values
