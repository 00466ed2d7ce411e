-- The alerts raised at each insert, judged by the rows stored until then.
WITH RECURSIVE raw AS $raw_humidity, breaches AS MATERIALIZED (
    SELECT sensor_id, detected_at, avg(h) AS avg_humidity, count(h) AS value_count
    FROM (SELECT DISTINCT sensor_id, inserted_at AS detected_at FROM readings)
    JOIN raw USING (sensor_id)
    WHERE inserted_at <= detected_at AND read_at > detected_at - INTERVAL 12 HOURS
    GROUP BY ALL
    HAVING avg(h) > 55
), alerts AS (
    SELECT sensor_id, min(detected_at) AS detected_at FROM breaches GROUP BY ALL
    UNION ALL
    SELECT sensor_id, min(later.detected_at)
    FROM alerts JOIN breaches later USING (sensor_id)
    WHERE later.detected_at >= alerts.detected_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT * FROM breaches SEMI JOIN alerts USING (sensor_id, detected_at)
