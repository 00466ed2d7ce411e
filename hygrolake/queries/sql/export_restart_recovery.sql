WITH first_run AS (FROM readings WHERE inserted_at < '2024-10-01' AND read_at > '1970-01-01'),
     third_run AS (
         FROM readings r
         WHERE read_at > (SELECT coalesce(max(read_at), '1970-01-01') FROM first_run WHERE sensor_id = r.sensor_id)
     )
SELECT sensor_id, strftime(read_at, '%Y') AS year, strftime(read_at, '%m') AS month,
       count(*) AS bronze_rows, count(DISTINCT read_at) AS silver_rows
FROM (FROM first_run UNION ALL FROM third_run WHERE inserted_at < '2024-11-01' UNION ALL FROM third_run)
GROUP BY ALL
