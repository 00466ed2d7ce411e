-- The alerts, with the stored polls in place of the readings.
WITH readings AS (SELECT *, read_at AS inserted_at FROM $ingest_readings)
FROM $humidity_alerts
