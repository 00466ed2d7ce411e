SELECT * EXCLUDE (object_key) FROM $first_lines
