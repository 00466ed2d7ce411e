-- After a failure the next attempt is the next breach; after a delivery it is the first one a day or more later.
WITH RECURSIVE breaches AS MATERIALIZED (
    SELECT sensor_id, read_at AS attempted_at, avg_humidity,
           NOT EXISTS (FROM mail_outages WHERE started_at <= read_at AND coalesce(ended_at > read_at, true))
               AS delivered
    FROM $rolling_humidity_12h
    WHERE is_breach
), linked AS MATERIALIZED (
    SELECT this.*, later.attempted_at AS next_at
    FROM breaches this
    ASOF LEFT JOIN breaches later ON this.sensor_id = later.sensor_id
        AND this.attempted_at + if(this.delivered, INTERVAL 24 HOURS, INTERVAL 1 MICROSECOND) <= later.attempted_at
), attempts AS (
    (SELECT DISTINCT ON (sensor_id) * FROM linked ORDER BY attempted_at)
    UNION ALL
    SELECT linked.*
    FROM attempts
    JOIN linked ON linked.sensor_id = attempts.sensor_id AND linked.attempted_at = attempts.next_at
)
SELECT * EXCLUDE (next_at) FROM attempts
