-- Every reading with its humidity h, which is null unless finite.
SELECT sensor_id, read_at, inserted_at, if(isfinite(humidity_percent), humidity_percent, NULL) AS h FROM readings
