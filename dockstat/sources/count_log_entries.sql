-- count_log_entries: expected result in DuckDB SQL (after the stored_logs fragment)
SELECT direction, line_no, weekday, station_id, trips FROM count_entries
