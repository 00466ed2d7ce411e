-- The daily summary, with silver in place of the readings.
WITH silver AS (FROM $first_arrivals WHERE read_at > '1970-01-01')
FROM (WITH readings AS (FROM silver) FROM $daily_summary)
