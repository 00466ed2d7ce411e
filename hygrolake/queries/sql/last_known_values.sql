SELECT sensor_id, c.value AS temperature_c, c.read_at AS temperature_c_at, f.value AS temperature_f,
       f.read_at AS temperature_f_at, h.value AS humidity_percent, h.read_at AS humidity_percent_at
FROM (
    SELECT sensor_id,
           max({read_at: read_at, value: temperature_c}) FILTER (read_at IS NOT NULL AND NOT isnan(temperature_c)) AS c,
           max({read_at: read_at, value: temperature_f}) FILTER (read_at IS NOT NULL AND NOT isnan(temperature_f)) AS f,
           max({read_at: read_at, value: humidity_percent})
               FILTER (read_at IS NOT NULL AND NOT isnan(humidity_percent)) AS h
    FROM readings
    GROUP BY sensor_id
)
