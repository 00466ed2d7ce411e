SELECT sensor_id, min(t) AS streak_start, max(t) AS streak_end, epoch(max(t) - min(t)) AS duration_seconds,
       count(*) AS reading_count, (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS avg_humidity,
       max(h) AS peak_humidity
FROM (
    SELECT *, count(*) FILTER (h < 60 OR pause > INTERVAL 2 HOURS) OVER (PARTITION BY sensor_id ORDER BY t, h) AS breaks
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY sensor_id ORDER BY t, h) AS pause FROM $staged_values)
)
WHERE h >= 60
GROUP BY sensor_id, breaks
HAVING duration_seconds >= 3600
