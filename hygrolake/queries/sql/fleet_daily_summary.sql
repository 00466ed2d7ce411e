SELECT *
FROM (
    SELECT read_at_local::DATE AS day, count(DISTINCT sensor_id) AS sensor_count, count(*) AS reading_count,
           min(f) AS temp_f_min, max(f) AS temp_f_max,
           (round(100 * sum(f) / count(f)) / 100)::DECIMAL(5, 2) AS temp_f_avg,
           min(h) AS humidity_min, max(h) AS humidity_max,
           (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS humidity_avg
    FROM $staged_values
    GROUP BY ALL
)
JOIN (SELECT day, count(*) FILTER (humidity_avg >= 60) AS damp_sensors FROM $daily_summary GROUP BY day) USING (day)
