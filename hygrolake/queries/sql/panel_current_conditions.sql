SELECT sensor_id, t AS read_at_utc, f::DOUBLE AS temperature_f, temperature_band,
       h::DOUBLE AS humidity_percent, humidity_band
FROM $coloured_readings
QUALIFY t = max(t) OVER (PARTITION BY sensor_id)
