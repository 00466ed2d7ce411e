SELECT sensor_id, day, temp_f_avg,
       CASE category WHEN 'coldest' THEN temp_f_min WHEN 'hottest' THEN temp_f_max END AS temp_f_extreme,
       humidity_avg, category,
       row_number() OVER (PARTITION BY sensor_id, category ORDER BY score NULLS LAST, day) AS rank
FROM $scored_days
QUALIFY rank <= 15
