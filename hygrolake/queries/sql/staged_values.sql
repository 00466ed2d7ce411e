-- The staged readings under short names: t is the UTC time, c and f the temperatures, h the humidity.
SELECT sensor_id, read_at_utc AS t, read_at_local, date_trunc('month', read_at_local)::DATE AS month,
       temperature_c AS c, temperature_f AS f, humidity_percent AS h
FROM $stg_readings
