SELECT sensor_id, strftime(read_at, '%Y') AS year, strftime(read_at, '%m') AS month, read_at,
       read_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS read_at_local,
       temperature_c, temperature_f, humidity_percent
FROM readings
WHERE strftime(read_at_local, '%Y-%m') = '2024-10'
