SELECT * REPLACE (threshold::DOUBLE AS threshold), 12 AS window_hours FROM $alerts_by_threshold WHERE threshold = 55
