SELECT category, row_number() OVER (PARTITION BY category ORDER BY score NULLS LAST, day, sensor_id) AS rank,
       sensor_id, day, reading_count, temp_f_avg, humidity_avg
FROM $scored_days
QUALIFY rank <= 15
