-- streaming_trip_line_profile: expected result in DuckDB SQL (after the raw_lines fragment)
SELECT * FROM profile
