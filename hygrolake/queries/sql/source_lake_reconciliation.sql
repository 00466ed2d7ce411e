SELECT sensor_id, date_trunc('month', read_at)::DATE AS month, count(*) FILTER (in_source AND in_lake) AS matched,
       count(*) FILTER (in_lake IS NULL AND read_at > coalesce(watermark, '1970-01-01')) AS pending,
       count(*) FILTER (in_lake IS NULL AND read_at <= coalesce(watermark, '1970-01-01')) AS missing,
       count(*) FILTER (in_source IS NULL) AS lake_only
FROM (
    FROM (SELECT DISTINCT sensor_id, read_at, true AS in_source FROM readings)
    FULL JOIN (SELECT DISTINCT sensor_id, read_at, true AS in_lake FROM $data_lines) USING (sensor_id, read_at)
)
LEFT JOIN $export_watermarks USING (sensor_id)
WHERE read_at IS NOT NULL
GROUP BY ALL
