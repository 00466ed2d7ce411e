SELECT sensor_id, rank, streak_start, streak_end, duration_hours, avg_humidity, peak_humidity
FROM $ranked_streaks
WHERE rank <= 20
