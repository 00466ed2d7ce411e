SELECT DISTINCT ON (sensor_id, t)
       sensor_id, t AS read_at_utc, count(*) OVER last_7 AS count_7d, count(*) OVER last_30 AS count_30d,
       avg(f) OVER last_7 AS temp_f_7d, avg(f) OVER last_30 AS temp_f_30d,
       avg(h) OVER last_7 AS humidity_7d, avg(h) OVER last_30 AS humidity_30d
FROM $staged_values
WINDOW series AS (PARTITION BY sensor_id ORDER BY epoch_us(t)),
       last_7 AS (series RANGE 7 * 86400000000 - 1 PRECEDING),
       last_30 AS (series RANGE 30 * 86400000000 - 1 PRECEDING)
