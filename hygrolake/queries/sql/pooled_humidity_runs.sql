SELECT min(number) AS first_reading_no, min(read_at_local) AS run_start, max(read_at_local) AS run_end,
       count(*) AS reading_count, (round(100 * sum(h) / count(h)) / 100)::DECIMAL(5, 2) AS avg_humidity,
       max(h) AS peak_humidity
FROM (
    SELECT *, row_number() OVER pooled AS number, count(*) FILTER (h < 60) OVER pooled AS lows
    FROM $staged_values
    WINDOW pooled AS (ORDER BY read_at_local, t, h)
)
WHERE h >= 60
GROUP BY lows
