-- The sizes of the marts over the earlier readings after runs 1 and 2, and over all after run 3.
WITH earlier AS (FROM readings WHERE inserted_at < '2024-11-01')
SELECT run_no, model, row_count, sensor_count, reading_total
FROM (
    SELECT unnest([1, 2]) AS run_no, * FROM (WITH readings AS (FROM earlier) FROM $warehouse_build)
    UNION ALL
    SELECT 3, * FROM $warehouse_build
)
WHERE model <> 'stg_readings'
