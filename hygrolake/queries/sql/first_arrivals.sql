-- The first reading to arrive for each sensor and time, with NaN as null.
SELECT *
FROM (
    SELECT sensor_id, read_at,
           if(isnan(temperature_c), NULL, temperature_c) AS temperature_c,
           if(isnan(temperature_f), NULL, temperature_f) AS temperature_f,
           if(isnan(humidity_percent), NULL, humidity_percent) AS humidity_percent,
           inserted_at
    FROM readings
    WHERE read_at IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, read_at
    ORDER BY inserted_at, temperature_c NULLS LAST, temperature_f NULLS LAST, humidity_percent NULLS LAST
) = 1
