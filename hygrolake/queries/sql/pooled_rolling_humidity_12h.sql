SELECT DISTINCT ON (read_at)
       read_at, count(h) OVER recent AS value_count, avg(h) OVER recent AS avg_humidity,
       coalesce(avg_humidity > 55, false) AS is_breach
FROM $raw_humidity
WHERE read_at IS NOT NULL
WINDOW recent AS (ORDER BY epoch_us(read_at) RANGE 12 * 3600000000 - 1 PRECEDING)
