SELECT sensor_id, threshold,
       (SELECT count(*) FROM $rolling_humidity_12h m
        WHERE m.sensor_id = tried.sensor_id AND avg_humidity > tried.threshold) AS breach_count,
       count(detected_at) AS alert_count, min(detected_at) AS first_alert_at, max(detected_at) AS last_alert_at
FROM (SELECT sensor_id, unnest([50, 55, 60, 65, 75]) AS threshold FROM readings GROUP BY sensor_id) tried
LEFT JOIN $alerts_by_threshold USING (sensor_id, threshold)
GROUP BY sensor_id, threshold
