WITH staged AS $stg_readings,
     days AS $daily_summary,
     months AS (SELECT DISTINCT sensor_id, month FROM $staged_values)
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_readings' AS model, column_name, 'not_null' AS test_name, failures
    FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE sensor_id)) FROM staged)
        ON COLUMNS(*) INTO NAME column_name VALUE failures
    )
    UNION ALL SELECT 'stg_readings', 'read_at_utc', 'no_recent_gaps', count(*) FROM $recent_gaps
    UNION ALL SELECT 'daily_summary', 'day', 'not_null', count(*) - count(day) FROM days
    UNION ALL SELECT 'daily_summary', 'day', 'unique', count(*) - count(DISTINCT (sensor_id, day)) FROM days
    UNION ALL SELECT 'monthly_summary', 'month', 'not_null', count(*) - count(month) FROM months
    UNION ALL SELECT 'monthly_summary', 'month', 'unique', count(*) - count(DISTINCT (sensor_id, month)) FROM months
)
