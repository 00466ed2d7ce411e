-- Mean raw humidity in the 12-hour windows that start on every full hour.
SELECT sensor_id, window_start, window_start + INTERVAL 12 HOURS AS window_end, count(*) AS value_count,
       avg(h) AS avg_humidity, avg(h) > 55 AS is_breach
FROM (SELECT *, date_trunc('hour', read_at) - to_hours(unnest(range(12))) AS window_start FROM $raw_humidity)
WHERE read_at IS NOT NULL AND h IS NOT NULL
GROUP BY sensor_id, window_start
