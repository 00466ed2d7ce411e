SELECT sensor_id, month, measure, n AS value_count, list_min(inside) AS whisker_low, p25, median, p75,
       list_max(inside) AS whisker_high, n - len(inside) AS outlier_count
FROM (
    SELECT *, [v FOR v IN sorted IF v BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)] AS inside
    FROM (
        SELECT sensor_id, month, measure, count(*) AS n, list(value ORDER BY value) AS sorted,
               sorted[(n + 3) // 4] AS p25, sorted[(n + 1) // 2] AS median, sorted[(3 * n + 3) // 4] AS p75
        FROM $charted_values
        GROUP BY sensor_id, month, measure
    )
)
