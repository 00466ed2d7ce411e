WITH silver AS $silver_build_full
SELECT *, 'bronze' AS origin FROM silver
UNION ALL BY NAME
SELECT *, 'backfill' AS origin
FROM (
    SELECT * EXCLUDE (inserted_at), strftime(read_at, '%Y') AS year, strftime(read_at, '%m') AS month
    FROM $first_arrivals
)
ANTI JOIN silver USING (sensor_id, year, month, read_at)
