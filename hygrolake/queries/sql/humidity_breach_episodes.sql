SELECT sensor_id, min(read_at) AS started_at, max(read_at) AS last_breach_at,
       arg_max_null(next_at, read_at) AS cleared_at, count(*) AS breach_count, max(avg_humidity) AS peak_avg_humidity
FROM (
    SELECT *, lead(read_at) OVER series AS next_at, count(*) FILTER (NOT is_breach) OVER series AS calm_times
    FROM $rolling_humidity_12h
    WINDOW series AS (PARTITION BY sensor_id ORDER BY read_at)
)
WHERE is_breach
GROUP BY sensor_id, calm_times
