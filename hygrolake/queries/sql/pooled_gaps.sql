SELECT *, epoch(gap_end - gap_start) AS gap_seconds
FROM (SELECT lag(t) OVER (ORDER BY t) AS gap_start, t AS gap_end FROM $staged_values)
WHERE gap_seconds > 7200
