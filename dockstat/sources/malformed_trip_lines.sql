-- malformed_trip_lines: expected result in DuckDB SQL (after the raw_lines fragment)
SELECT file_name, line_no, value, reason FROM reasons WHERE reason IS NOT NULL
