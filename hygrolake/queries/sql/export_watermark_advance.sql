SELECT sensor_id,
       CASE WHEN marks.sensor_id IS NULL THEN 'missing' WHEN watermark IS NULL THEN 'unreadable' ELSE 'ok' END
           AS mark_state,
       coalesce(watermark, '1970-01-01') AS old_watermark, count(read_at) AS pending_rows,
       count(DISTINCT year || month) AS pending_months, coalesce(max(read_at), old_watermark) AS new_watermark
FROM (SELECT sensor_id FROM readings UNION SELECT sensor_id FROM export_marks)
LEFT JOIN $export_watermarks marks USING (sensor_id)
LEFT JOIN $export_bronze_incremental USING (sensor_id)
GROUP BY sensor_id, marks.sensor_id, watermark
