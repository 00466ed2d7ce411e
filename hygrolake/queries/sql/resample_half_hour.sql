WITH slots AS (
    SELECT sensor_id, time_bucket(INTERVAL 30 MINUTES, t) AS slot_start, count(*) AS reading_count,
           avg(f) AS temperature_f, avg(h) AS humidity_percent
    FROM $staged_values
    GROUP BY ALL
)
SELECT * FROM slots
UNION ALL
SELECT a.sensor_id, empty, 0,
       a.temperature_f + (b.temperature_f - a.temperature_f) * epoch(empty - a.slot_start) / width,
       a.humidity_percent + (b.humidity_percent - a.humidity_percent) * epoch(empty - a.slot_start) / width
FROM (
    SELECT a, b, epoch(b.slot_start - a.slot_start) AS width,
           unnest(range(a.slot_start + INTERVAL 30 MINUTES, b.slot_start, INTERVAL 30 MINUTES)) AS empty
    FROM slots a
    ASOF JOIN slots b ON a.sensor_id = b.sensor_id AND a.slot_start < b.slot_start
    WHERE width <= 7200
)
