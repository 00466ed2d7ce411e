-- Failed polls with the same number of successful polls before them form a run.
SELECT sensor_id, min(polled_at) AS first_failed_at, max(polled_at) AS last_failed_at,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at, count(*) AS failed_polls
FROM (
    SELECT *, count(*) FILTER (NOT failed) OVER series AS successes, lead(polled_at) OVER series AS next_at
    FROM (SELECT DISTINCT poll_id, sensor_id, polled_at, error_text IS NOT NULL AS failed FROM sensor_polls)
    WINDOW series AS (PARTITION BY sensor_id ORDER BY polled_at, poll_id)
)
WHERE failed
GROUP BY sensor_id, successes
HAVING count(*) >= 2
