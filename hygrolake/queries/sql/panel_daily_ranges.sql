SELECT request_id, sensor_id, day, temp_f_min::DOUBLE AS temp_f_min, temp_f_avg::DOUBLE AS temp_f_avg,
       temp_f_max::DOUBLE AS temp_f_max, humidity_min::DOUBLE AS humidity_min, humidity_avg::DOUBLE AS humidity_avg,
       humidity_max::DOUBLE AS humidity_max
FROM panel_requests
JOIN $daily_summary USING (sensor_id)
WHERE day::TIMESTAMP BETWEEN range_from AND range_to
