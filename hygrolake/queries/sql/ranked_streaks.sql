-- High readings with the same number of low readings before them form a streak.
SELECT sensor_id, min(read_at_local) AS streak_start, max(read_at_local) AS streak_end,
       30 * count(*) AS duration_minutes, (count(*) / 2)::DECIMAL(12, 1) AS duration_hours,
       (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS avg_humidity, max(h) AS peak_humidity,
       count(*) AS reading_count,
       row_number() OVER (PARTITION BY sensor_id ORDER BY count(*) DESC, lows) AS rank
FROM (
    SELECT *, count(*) FILTER (h < 60) OVER (PARTITION BY sensor_id ORDER BY read_at_local, t, h) AS lows
    FROM $staged_values
)
WHERE h >= 60
GROUP BY sensor_id, lows
HAVING count(*) >= 2
