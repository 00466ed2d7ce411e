SELECT * FROM $silver_build_full SEMI JOIN $bronze_pending_files USING (sensor_id, year, month)
