SELECT 'fahrenheit_range' AS check_name, count(f) AS checked_rows, count(*) FILTER (f < -4 OR f > 140) AS failures
FROM $staged_values
UNION ALL SELECT 'fahrenheit_formula', count(f), count(*) FILTER (abs(f - 1.8 * c - 32) > 0.02) FROM $staged_values
UNION ALL SELECT 'month_range', count(*), count(*) FILTER (month_num NOT BETWEEN 1 AND 12) FROM $hourly_profile
UNION ALL SELECT 'hour_range', count(*), count(*) FILTER (hour_of_day NOT BETWEEN 0 AND 23) FROM $hourly_profile
UNION ALL SELECT 'rank_range', count(*), count(*) FILTER (rank NOT BETWEEN 1 AND 15) FROM $extreme_days
UNION ALL SELECT 'category_values', count(*), count(*) FILTER (category NOT IN ('coldest', 'hottest', 'most_humid'))
FROM $extreme_days
