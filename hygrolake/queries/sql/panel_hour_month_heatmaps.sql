SELECT sensor_id, make_timestamp(2024, month_num, 1, hour_of_day, 0, 0) AS cell_time,
       temp_f_avg::DOUBLE AS temp_f_avg, humidity_avg::DOUBLE AS humidity_avg
FROM $hourly_profile
