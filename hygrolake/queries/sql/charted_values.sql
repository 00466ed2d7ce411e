-- One row per staged value of the two charted measures.
SELECT sensor_id, month, 'temperature_f' AS measure, f AS value FROM $staged_values WHERE f IS NOT NULL
UNION ALL
SELECT sensor_id, month, 'humidity_percent', h FROM $staged_values
