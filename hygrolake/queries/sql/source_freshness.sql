SELECT sensor_id, max(read_at) AS max_loaded_at, epoch(TIMESTAMP '2024-11-08 12:00:00' - max(read_at)) AS age_seconds,
       CASE WHEN age_seconds <= 7200 THEN 'pass' WHEN age_seconds <= 21600 THEN 'warn' ELSE 'error' END AS status
FROM readings
GROUP BY sensor_id
