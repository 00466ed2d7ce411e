WITH files AS (SELECT * EXCLUDE (body), uploaded_at::DATE AS night FROM $data_files),
     met AS (
         SELECT *, (SELECT max(object_key) FROM files WHERE sensor_id = this.sensor_id AND night < this.night) AS mark
         FROM files this
     )
SELECT sensor_id, object_key, mark,
       (SELECT min(night) FROM met
        WHERE sensor_id = skipped.sensor_id AND year = skipped.year AND month = skipped.month
          AND night >= skipped.night AND coalesce(object_key > mark, true)) AS recovered_on
FROM met skipped
WHERE object_key <= mark
