SELECT sensor_id, count(h) FILTER (read_at > '2024-11-08 00:00:00') AS value_count,
       avg(h) FILTER (read_at > '2024-11-08 00:00:00') AS avg_humidity, coalesce(avg_humidity > 55, false) AS is_breach
FROM $raw_humidity
GROUP BY sensor_id
