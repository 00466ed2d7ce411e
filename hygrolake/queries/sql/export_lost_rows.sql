WITH met AS (
    SELECT sensor_id, read_at, inserted_at, greatest(max(read_at) OVER earlier, TIMESTAMP '1970-01-01') AS watermark
    FROM readings
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY inserted_at::DATE RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT *, EXISTS (FROM met WHERE sensor_id = lost.sensor_id AND read_at = lost.read_at AND read_at > watermark)
              AS has_exported_twin
FROM met lost
WHERE read_at <= watermark
