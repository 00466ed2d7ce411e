SELECT sensor_id, month, measure, coalesce(band, 'unknown') AS band, count(*) AS reading_count,
       sum(held) AS held_seconds
FROM (
    SELECT *, unnest(['temperature_f', 'humidity_percent']) AS measure,
           unnest([temperature_band, humidity_band]) AS band
    FROM (
        SELECT *, least(epoch(lead(t, 1, t) OVER (PARTITION BY sensor_id ORDER BY t) - t), 7200) AS held
        FROM $coloured_readings
    )
)
GROUP BY ALL
