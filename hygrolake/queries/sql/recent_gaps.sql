SELECT *, epoch(gap_end - gap_start) AS gap_seconds
FROM (
    SELECT sensor_id, lag(t) OVER (PARTITION BY sensor_id ORDER BY t) AS gap_start, t AS gap_end
    FROM $staged_values
    WHERE t >= '2024-11-01 12:00:00'
)
WHERE gap_seconds > 7200
