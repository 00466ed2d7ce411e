SELECT sensor_id, object_key, year, month, is_new, max(object_key) OVER (PARTITION BY sensor_id) AS next_mark
FROM (
    SELECT *, object_key > if(json_type(mark -> 'last_key') = 'VARCHAR', mark ->> 'last_key', '') AS is_new
    FROM $data_files
    LEFT JOIN (SELECT sensor_id, if(json_valid(body), body, '{}')::JSON AS mark FROM silver_marks) USING (sensor_id)
)
QUALIFY bool_or(is_new) OVER (PARTITION BY sensor_id, year, month)
