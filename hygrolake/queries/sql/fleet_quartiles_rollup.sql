SELECT period, measure, n AS value_count, sorted[1] AS min_value, sorted[(n + 3) // 4] AS p25,
       sorted[(n + 1) // 2] AS median, sorted[(3 * n + 3) // 4] AS p75, sorted[n] AS max_value
FROM (
    SELECT period, measure, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM (SELECT *, unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period FROM $charted_values)
    GROUP BY ALL
)
