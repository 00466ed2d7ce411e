SELECT sensor_id, month(read_at_local)::INT AS month_num, strftime(read_at_local, '%b') AS month_name,
       hour(read_at_local)::INT AS hour_of_day, count(*) AS reading_count,
       (round(100 * sum(f) / count(f)) / 100)::DECIMAL(5, 2) AS temp_f_avg,
       (round(100 * sum(c) / count(c)) / 100)::DECIMAL(5, 2) AS temp_c_avg,
       (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS humidity_avg
FROM $staged_values
GROUP BY ALL
