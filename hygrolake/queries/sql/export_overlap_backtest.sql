-- The lost instants that lie within each overlap before their first watermark, and those that do not.
WITH missing AS (
    SELECT read_at, min(watermark) AS watermark
    FROM $export_lost_rows
    WHERE NOT has_exported_twin
    GROUP BY sensor_id, read_at
)
SELECT overlap_hours,
       (SELECT count(*) FROM missing WHERE read_at > watermark - to_hours(overlap_hours)) AS rescued_rows,
       (SELECT count(*) FROM missing WHERE read_at <= watermark - to_hours(overlap_hours)) AS lost_rows
FROM unnest([0, 1, 6, 24, 72, 168, 720]) AS tried(overlap_hours)
