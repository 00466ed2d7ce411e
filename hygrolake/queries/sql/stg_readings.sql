-- Valid readings with local time. Going through text rounds a double from its shortest decimal form.
SELECT sensor_id,
       read_at AS read_at_utc,
       read_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS read_at_local,
       try_cast(temperature_c::VARCHAR AS DECIMAL(5, 2)) AS temperature_c,
       try_cast(temperature_f::VARCHAR AS DECIMAL(5, 2)) AS temperature_f,
       try_cast(humidity_percent::VARCHAR AS DECIMAL(5, 2)) AS humidity_percent
FROM $judged_readings
WHERE reason IS NULL
