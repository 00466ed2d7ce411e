-- Each sensor's rows by where the stream routes them.
SELECT sensor_id, count(DISTINCT read_at) FILTER (route = 'timely') AS accepted_rows,
       count(*) FILTER (route = 'timely') - accepted_rows AS duplicate_rows,
       count(*) FILTER (route = 'late') AS late_rows, count(reason) AS invalid_rows
FROM (
    SELECT *, coalesce(reason, if(inserted_at > read_at + INTERVAL 6 HOURS, 'late', 'timely')) AS route
    FROM $judged_readings
)
GROUP BY sensor_id
