-- Twelve labelled values for each sensor and day of the last 90.
SELECT sensor_id, point[1] AS panel_id, point[2] AS label, day::TIMESTAMP AS point_time, point[3]::DOUBLE AS value
FROM (
    SELECT sensor_id, day, unnest(points) AS point
    FROM (
        SELECT sensor_id, day, [
            (5, 'Temperature (°F)', temp_f_avg::DOUBLE),
            (5, 'Humidity (%)', humidity_avg),
            (6, '7-day avg temp (°F)', avg(temp_f_avg) OVER last_7),
            (6, '30-day avg temp (°F)', avg(temp_f_avg) OVER last_30),
            (6, '7-day avg humidity (%)', avg(humidity_avg) OVER last_7),
            (6, '30-day avg humidity (%)', avg(humidity_avg) OVER last_30),
            (7, 'Min Temp', temp_f_min), (7, 'Avg Temp', temp_f_avg), (7, 'Max Temp', temp_f_max),
            (8, 'Min Humidity', humidity_min), (8, 'Avg Humidity', humidity_avg), (8, 'Max Humidity', humidity_max)
        ] AS points
        FROM $daily_summary
        WHERE day BETWEEN '2024-08-11' AND '2024-11-08'
        WINDOW last_7 AS (PARTITION BY sensor_id ORDER BY day ROWS 6 PRECEDING),
               last_30 AS (PARTITION BY sensor_id ORDER BY day ROWS 29 PRECEDING)
    )
)
