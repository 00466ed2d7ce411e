-- n, s and q are the count, sum and sum of squares of the earlier values, in hundredths.
WITH hourly AS (SELECT *, hour(read_at_local) AS hour, (h * 100)::HUGEINT AS v FROM $staged_values)
SELECT sensor_id, t AS read_at_utc, h AS humidity_percent, mean AS expected_humidity, (h - mean) / deviation AS z_score
FROM hourly
JOIN (
    SELECT sensor_id, hour, avg(h) AS mean, stddev_pop(h) AS deviation, count(*) AS n, sum(v) AS s, sum(v * v) AS q
    FROM hourly
    WHERE t < '2024-11-01 12:00:00'
    GROUP BY ALL
    HAVING n >= 10 AND min(h) < max(h)
) USING (sensor_id, hour)
WHERE t >= '2024-11-01 12:00:00' AND (n * v - s) * (n * v - s) > 9 * (n * q - s * s)
