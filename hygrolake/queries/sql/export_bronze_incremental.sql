SELECT sensor_id, strftime(read_at, '%Y') AS year, strftime(read_at, '%m') AS month, read_at,
       temperature_c, temperature_f, humidity_percent
FROM readings
LEFT JOIN $export_watermarks USING (sensor_id)
WHERE read_at > coalesce(watermark, '1970-01-01')
