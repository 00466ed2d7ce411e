SELECT sensor_id, count(*) AS interval_count, min(s) AS min_seconds,
       list(s ORDER BY s)[(count(*) + 1) // 2] AS median_seconds, max(s) AS max_seconds,
       count(*) FILTER (s BETWEEN 29 * 60 AND 31 * 60) AS half_hour_intervals, count(*) FILTER (s > 7200) AS long_gaps
FROM (SELECT sensor_id, epoch(t - lag(t) OVER (PARTITION BY sensor_id ORDER BY t)) AS s FROM $staged_values)
WHERE s > 0
GROUP BY sensor_id
