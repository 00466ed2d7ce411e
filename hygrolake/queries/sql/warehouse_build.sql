SELECT model, if(model = 'stg_readings', 'view', 'table') AS materialized, count(sensor_id) AS row_count,
       count(DISTINCT sensor_id) AS sensor_count,
       if(model = 'extreme_days', NULL, coalesce(sum(reading_count), 0))::BIGINT AS reading_total
FROM unnest(['stg_readings', 'daily_summary', 'monthly_summary', 'hourly_profile', 'extreme_days', 'humidity_streaks'])
    AS models(model)
LEFT JOIN (
    SELECT 'stg_readings' AS model, sensor_id, 1 AS reading_count FROM $stg_readings
    UNION ALL SELECT 'daily_summary', sensor_id, reading_count FROM $daily_summary
    UNION ALL SELECT 'monthly_summary', sensor_id, count(*) FROM $staged_values GROUP BY sensor_id, month
    UNION ALL SELECT 'hourly_profile', sensor_id, reading_count FROM $hourly_profile
    UNION ALL SELECT 'extreme_days', sensor_id, NULL FROM $extreme_days
    UNION ALL SELECT 'humidity_streaks', sensor_id, reading_count FROM $humidity_streaks
) USING (model)
GROUP BY model
