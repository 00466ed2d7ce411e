-- Every reading, with the reason why it is invalid if it is.
SELECT *,
       CASE WHEN read_at IS NULL THEN 'missing_time'
            WHEN coalesce(isnan(temperature_c), true) THEN 'missing_temperature'
            WHEN temperature_c < -20 OR temperature_c > 60 THEN 'temperature_out_of_range'
            WHEN coalesce(isnan(humidity_percent), true) THEN 'missing_humidity'
            WHEN humidity_percent < 0 OR humidity_percent > 100 THEN 'humidity_out_of_range'
       END AS reason
FROM readings
