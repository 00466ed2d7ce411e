-- Pauses of over two hours between a sensor's inserts, or from its last until the newest of any sensor.
SELECT *, if(silent_seconds > 6 * 3600, 'error', 'warn') AS status
FROM (
    SELECT *, epoch(coalesce(resumed_at, (SELECT max(inserted_at) FROM readings)) - silent_since) AS silent_seconds
    FROM (
        SELECT sensor_id, inserted_at AS silent_since,
               lead(inserted_at) OVER (PARTITION BY sensor_id ORDER BY inserted_at) AS resumed_at
        FROM readings
    )
)
WHERE silent_seconds > 2 * 3600
