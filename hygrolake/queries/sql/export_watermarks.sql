-- Each saved export mark as a time, null if it is unreadable.
SELECT sensor_id,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(text AS TIMESTAMP)
       END AS watermark
FROM (SELECT sensor_id, if(json_valid(body), body, '{}') ->> 'last_exported_timestamp' AS text FROM export_marks)
