SELECT request_id, count(point_time) AS point_count,
       min(f) AS temp_f_min, max(f) AS temp_f_max, avg(f) AS temp_f_mean,
       min(h) AS humidity_min, max(h) AS humidity_max, avg(h) AS humidity_mean
FROM panel_requests
LEFT JOIN (SELECT *, temperature_f AS f, humidity_percent AS h FROM $panel_timeseries) USING (request_id)
GROUP BY request_id
