WITH past_year AS (
    SELECT *, read_at_local::DATE AS day FROM $staged_values WHERE day BETWEEN '2023-11-08' AND '2024-11-08'
)
SELECT sensor_id, day, date_trunc('week', day)::DATE AS week_start, count(t) AS reading_count,
       (round(100 * sum(f) / count(f)) / 100)::DECIMAL(5, 2) AS temp_f_avg,
       (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS humidity_avg,
       ((epoch((day + 1)::TIMESTAMP AT TIME ZONE 'America/New_York')
           - epoch(day::TIMESTAMP AT TIME ZONE 'America/New_York')) / 1800)::INT AS slots_expected,
       count(DISTINCT time_bucket(INTERVAL 30 MINUTES, t))::INT AS slots_filled
FROM (
    SELECT sensor_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM past_year
    GROUP BY sensor_id
)
LEFT JOIN past_year USING (sensor_id, day)
GROUP BY sensor_id, day
