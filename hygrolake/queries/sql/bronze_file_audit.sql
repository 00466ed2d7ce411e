SELECT sensor_id, object_key, count(read_at) AS good_lines, count(line_no) - count(read_at) AS bad_lines,
       count(*) FILTER (strftime(read_at, '%Y%m') <> year || month) AS misfiled_lines,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at
FROM (SELECT sensor_id, object_key FROM $data_files)
LEFT JOIN $data_lines USING (sensor_id, object_key)
GROUP BY sensor_id, object_key
