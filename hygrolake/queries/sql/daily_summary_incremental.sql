SELECT *
FROM $daily_summary
JOIN (
    SELECT sensor_id, (read_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York')::DATE AS day,
           CASE WHEN max(inserted_at) < '2024-11-01' THEN 'kept'
                WHEN min(inserted_at) >= '2024-11-01' THEN 'inserted'
                ELSE 'updated' END AS merge_action
    FROM $judged_readings
    WHERE reason IS NULL
    GROUP BY ALL
) USING (sensor_id, day)
