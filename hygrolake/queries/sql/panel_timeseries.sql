SELECT request_id, sensor_id, resolution, point_time, f::DOUBLE AS temperature_f, h::DOUBLE AS humidity_percent
FROM panel_requests
JOIN (
    SELECT sensor_id, 'raw' AS resolution, t AS point_time, f, h FROM $staged_values
    UNION ALL
    SELECT sensor_id, 'daily', day::TIMESTAMP, temp_f_avg, humidity_avg FROM $daily_summary
) USING (sensor_id)
WHERE point_time BETWEEN range_from AND range_to
  AND resolution = if(range_to > range_from + INTERVAL 30 DAYS, 'daily', 'raw')
