SELECT sensor_id, day,
       avg(f) OVER (series ROWS 6 PRECEDING) AS temp_f_7d, avg(f) OVER (series ROWS 29 PRECEDING) AS temp_f_30d,
       avg(h) OVER (series ROWS 6 PRECEDING) AS humidity_7d, avg(h) OVER (series ROWS 29 PRECEDING) AS humidity_30d
FROM (SELECT *, temp_f_avg AS f, humidity_avg AS h FROM $daily_summary)
WINDOW series AS (PARTITION BY sensor_id ORDER BY day)
