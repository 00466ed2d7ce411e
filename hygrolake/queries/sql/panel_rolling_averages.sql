SELECT request_id, row_number() OVER points AS point_no, resolution, point_time,
       avg(temperature_f) OVER week AS temp_f_7d, avg(temperature_f) OVER month AS temp_f_30d,
       avg(humidity_percent) OVER week AS humidity_7d, avg(humidity_percent) OVER month AS humidity_30d
FROM $panel_timeseries
WINDOW points AS (PARTITION BY request_id ORDER BY point_time, temperature_f NULLS LAST, humidity_percent),
       week AS (points ROWS if(resolution = 'raw', 335, 6) PRECEDING),
       month AS (points ROWS if(resolution = 'raw', 1439, 29) PRECEDING)
