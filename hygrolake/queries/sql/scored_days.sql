-- The days of the past year once per category, with a score that is lowest for the most extreme.
SELECT *, CASE category WHEN 'coldest' THEN temp_f_avg WHEN 'hottest' THEN -temp_f_avg ELSE -humidity_avg END AS score
FROM (SELECT *, unnest(['coldest', 'hottest', 'most_humid']) AS category FROM $daily_summary WHERE day >= '2023-11-08')
