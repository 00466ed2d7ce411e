SELECT * FROM $judged_readings WHERE reason IS NOT NULL
