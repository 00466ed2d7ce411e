SELECT sensor_id, read_at_local::DATE AS day, count(*) AS reading_count,
       min(f) AS temp_f_min, max(f) AS temp_f_max, (round(100 * sum(f) / count(f)) / 100)::DECIMAL(5, 2) AS temp_f_avg,
       min(c) AS temp_c_min, max(c) AS temp_c_max, (round(100 * sum(c) / count(c)) / 100)::DECIMAL(5, 2) AS temp_c_avg,
       min(h) AS humidity_min, max(h) AS humidity_max,
       (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS humidity_avg
FROM $staged_values
GROUP BY ALL
