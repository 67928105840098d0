-- parse_trip_lines: expected result in DuckDB SQL (after the raw_lines fragment)
SELECT file_name, line_no, start_text, trip_date, weekday, origin_id, destination_id FROM line_trips
