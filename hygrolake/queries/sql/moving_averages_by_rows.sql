SELECT sensor_id, row_number() OVER series AS reading_no, t AS read_at_utc,
       avg(f) OVER (series ROWS 335 PRECEDING) AS temp_f_7d, avg(f) OVER (series ROWS 1439 PRECEDING) AS temp_f_30d,
       avg(h) OVER (series ROWS 335 PRECEDING) AS humidity_7d, avg(h) OVER (series ROWS 1439 PRECEDING) AS humidity_30d
FROM $staged_values
WINDOW series AS (PARTITION BY sensor_id ORDER BY t, f NULLS LAST, h)
