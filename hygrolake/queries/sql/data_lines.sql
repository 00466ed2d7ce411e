-- Every line after the header that is not empty. read_at is null for a bad line.
SELECT sensor_id, year, month, object_key, line_no,
       CASE WHEN regexp_full_match(line, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                      || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?(,(-?\d+(\.\d+)?([eE][+-]?\d+)?|nan)?){3}')
            THEN try_cast(regexp_extract(line, '^.{19}[.\d]*') AS TIMESTAMP)
                 - coalesce(ahead, INTERVAL 0 HOURS) + coalesce(behind, INTERVAL 0 HOURS)
       END AS read_at,
       try_cast(nullif(fields[2], 'nan') AS DOUBLE) AS temperature_c,
       try_cast(nullif(fields[3], 'nan') AS DOUBLE) AS temperature_f,
       try_cast(nullif(fields[4], 'nan') AS DOUBLE) AS humidity_percent
FROM (
    SELECT *, string_split(line, ',') AS fields,
           try_cast(regexp_extract(fields[1], '\+(\d\d:\d\d)', 1) || ':00' AS INTERVAL) AS ahead,
           try_cast(regexp_extract(fields[1], '-(\d\d:\d\d)', 1) || ':00' AS INTERVAL) AS behind
    FROM (
        SELECT sensor_id, year, month, object_key, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM $data_files)
    )
)
WHERE line_no > 1 AND line <> ''
