-- The rows and the span of time in each sensor's UTC month.
SELECT sensor_id, strftime(read_at, '%Y') AS year, strftime(read_at, '%m') AS month, count(*) AS row_count,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at
FROM readings
WHERE read_at IS NOT NULL
GROUP BY ALL
