-- The one reading per sensor and time that the dashboard shows, with its colours.
SELECT *,
       CASE WHEN f < 50 THEN 'blue' WHEN f < 85 THEN 'green' WHEN f < 95 THEN 'orange' WHEN f >= 95 THEN 'red'
       END AS temperature_band,
       CASE WHEN h < 50 THEN 'green' WHEN h < 65 THEN 'yellow' WHEN h < 75 THEN 'orange' ELSE 'red' END AS humidity_band
FROM $staged_values
QUALIFY row_number() OVER (PARTITION BY sensor_id, t ORDER BY h DESC, f DESC NULLS LAST) = 1
