-- The rows and sensors in each of the 13 panels over the last 90 days.
SELECT panel_id::INT AS panel_id, count(sensor_id) AS row_count, count(DISTINCT sensor_id) AS sensor_count
FROM generate_series(1, 13) AS panels(panel_id)
LEFT JOIN (
    SELECT unnest([1, 2, 3, 4]) AS panel_id, sensor_id FROM $latest_readings
    UNION ALL SELECT unnest([5, 6, 7, 8]), sensor_id FROM $daily_summary WHERE day BETWEEN '2024-08-11' AND '2024-11-08'
    UNION ALL SELECT unnest([9, 10]), sensor_id FROM $hourly_profile
    UNION ALL SELECT if(category = 'coldest', 11, 12), sensor_id FROM $panel_ranked_days
    UNION ALL SELECT 13, sensor_id FROM $panel_longest_streaks
) USING (panel_id)
GROUP BY panel_id
