-- Runs of two or more polls of high humidity; open if no usable poll follows.
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, sensor_id, min(polled_at) AS streak_start,
       max(polled_at) AS streak_end, count(*) AS reading_count,
       (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS avg_humidity, max(h) AS peak_humidity,
       bool_or(is_last) AS is_open
FROM (
    SELECT *, count(*) FILTER (h < 60) OVER series AS lows, lead(poll_id) OVER series IS NULL AS is_last
    FROM (
        SELECT DISTINCT poll_id, sensor_id, polled_at, humidity_percent::VARCHAR::DECIMAL(5, 2) AS h
        FROM sensor_polls
        WHERE error_text IS NULL AND temperature_c BETWEEN -20 AND 60 AND humidity_percent BETWEEN 0 AND 100
    )
    WINDOW series AS (PARTITION BY sensor_id ORDER BY polled_at, poll_id)
)
WHERE h >= 60
GROUP BY sensor_id, lows
HAVING count(*) >= 2
