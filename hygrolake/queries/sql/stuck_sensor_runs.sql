SELECT sensor_id, min(read_at) AS run_start, max(read_at) AS run_end, count(*) AS reading_count,
       temperature_c, humidity_percent
FROM (
    SELECT *, sum(changed::INT) OVER (PARTITION BY sensor_id ORDER BY read_at, temperature_c, humidity_percent)
               AS changes
    FROM (
        SELECT *, [temperature_c, humidity_percent] IS DISTINCT FROM lag([temperature_c, humidity_percent])
                  OVER (PARTITION BY sensor_id ORDER BY read_at, temperature_c, humidity_percent) AS changed
        FROM (
            SELECT DISTINCT sensor_id, read_at, temperature_c, humidity_percent
            FROM $judged_readings
            WHERE reason IS NULL
        )
    )
)
GROUP BY sensor_id, changes, temperature_c, humidity_percent
HAVING count(*) >= 3 AND run_end - run_start > INTERVAL 2 HOURS
