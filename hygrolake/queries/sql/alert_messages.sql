-- The subject and text of each alert.
SELECT sensor_id, detected_at, concat('Sensor ', sensor_id, ': high humidity') AS subject,
       concat('Humidity averaged ', avg_humidity::VARCHAR::DECIMAL(38, 1), '% over the 12 hours up to ',
              strftime(detected_at, '%Y-%m-%d %H:%M'), ' UTC, above the limit of 55.0%. Look for damp.') AS body
FROM $humidity_alerts
