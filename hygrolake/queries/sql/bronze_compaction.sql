-- Every good line with its place in the sensor-month, and the file of 100,000 lines that it falls in.
SELECT sensor_id, year, month, place AS line_no,
       printf('raw/readings/year=%s/month=%s/compacted_%012d.csv.gz', year, month, place - (place - 1) % 100000)
           AS object_key,
       read_at, temperature_c, temperature_f, humidity_percent
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, year, month ORDER BY object_key, line_no) AS place
    FROM $data_lines
    WHERE read_at IS NOT NULL
)
