-- coverage_log_entries: expected result in DuckDB SQL (after the stored_logs fragment)
SELECT line_no, key, value FROM coverage_entries
