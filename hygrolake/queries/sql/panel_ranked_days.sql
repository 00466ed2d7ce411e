SELECT sensor_id, category, rank, day, temp_f_avg, temp_f_extreme, humidity_avg
FROM $extreme_days
WHERE category <> 'hottest'
