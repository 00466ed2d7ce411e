SELECT sensor_id, year, month, read_at, count(*) AS copies, count(DISTINCT object_key) AS file_count,
       count(DISTINCT (temperature_c, temperature_f, humidity_percent)) AS versions, min(object_key) AS kept_key
FROM $data_lines
WHERE read_at IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
