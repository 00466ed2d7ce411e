SELECT sensor_id, count(*) - count(reason) AS total_readings, max(read_at) FILTER (reason IS NULL) AS last_read_at,
       trunc(epoch(TIMESTAMP '2024-11-08 12:00:00' - last_read_at) / 60)::BIGINT AS age_minutes,
       CASE WHEN age_minutes >= 120 THEN 'red' WHEN age_minutes < 120 THEN 'green' END AS freshness_band
FROM $judged_readings
GROUP BY sensor_id
