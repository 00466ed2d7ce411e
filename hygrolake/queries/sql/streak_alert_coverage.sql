SELECT sensor_id, streak_start, streak_end, reading_count,
       count(*) FILTER (detected_at BETWEEN streak_start AND streak_end) AS alerts_during,
       min(detected_at) FILTER (detected_at BETWEEN streak_start AND streak_end) AS first_alert_at,
       count(*) FILTER (detected_at > streak_start - INTERVAL 24 HOURS AND detected_at < streak_start) > 0
           AS warned_before
FROM (
    SELECT sensor_id, min(t) AS streak_start, max(t) AS streak_end, count(*) AS reading_count
    FROM (SELECT *, count(*) FILTER (h < 60) OVER (PARTITION BY sensor_id ORDER BY t, h) AS lows FROM $staged_values)
    WHERE h >= 60
    GROUP BY sensor_id, lows
    HAVING count(*) >= 2
)
LEFT JOIN $humidity_alerts USING (sensor_id)
GROUP BY ALL
