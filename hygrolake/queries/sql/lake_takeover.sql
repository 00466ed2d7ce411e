-- The loggers' first lines, and the first exported reading for every instant that they lack.
WITH silver AS $silver_build_full,
exported AS (
    SELECT readings.*
    FROM readings
    LEFT JOIN $export_watermarks USING (sensor_id)
    WHERE read_at > coalesce(watermark, '1970-01-01')
)
FROM silver
UNION ALL BY NAME
FROM (
    WITH readings AS (FROM exported)
    SELECT * EXCLUDE (inserted_at), strftime(read_at, '%Y') AS year, strftime(read_at, '%m') AS month
    FROM $first_arrivals
)
ANTI JOIN silver USING (sensor_id, year, month, read_at)
