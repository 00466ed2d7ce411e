-- From each sensor's first breach, jump to the first breach a day or more later, and so on.
WITH RECURSIVE breaches AS MATERIALIZED (
    SELECT *
    FROM (SELECT *, read_at AS detected_at, unnest([50, 55, 60, 65, 75]) AS threshold FROM $rolling_humidity_12h)
    WHERE avg_humidity > threshold
), alerts AS (
    SELECT sensor_id, threshold, min(detected_at) AS detected_at FROM breaches GROUP BY ALL
    UNION ALL
    SELECT sensor_id, threshold, min(later.detected_at)
    FROM alerts JOIN breaches later USING (sensor_id, threshold)
    WHERE later.detected_at >= alerts.detected_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT sensor_id, detected_at, avg_humidity, threshold
FROM alerts JOIN breaches USING (sensor_id, threshold, detected_at)
