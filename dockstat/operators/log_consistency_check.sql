-- log_consistency_check: expected result in DuckDB SQL (after the stored_logs fragment)
, line_nos AS (SELECT line_no FROM count_logs UNION SELECT line_no FROM coverage_log),
dep AS (SELECT line_no, CAST(coalesce(sum(trips), 0) AS BIGINT) AS departures FROM count_logs c LEFT JOIN count_entries e USING (direction, line_no) WHERE c.direction = 'departures' GROUP BY line_no),
arr AS (SELECT line_no, CAST(coalesce(sum(trips), 0) AS BIGINT) AS arrivals FROM count_logs c LEFT JOIN count_entries e USING (direction, line_no) WHERE c.direction = 'arrivals' GROUP BY line_no),
cov AS (SELECT line_no, CAST(sum(value) AS BIGINT) AS covered_trips FROM coverage_entries WHERE key = 'viajes totales' GROUP BY line_no)
SELECT l.line_no, d.departures, a.arrivals, c.covered_trips,
       coalesce(d.departures = a.arrivals AND a.arrivals = c.covered_trips, false) AS consistent
FROM line_nos l LEFT JOIN dep d USING (line_no) LEFT JOIN arr a USING (line_no) LEFT JOIN cov c USING (line_no)
