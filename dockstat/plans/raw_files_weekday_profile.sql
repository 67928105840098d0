-- raw_files_weekday_profile: expected result in DuckDB SQL (after the raw_lines fragment)
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM trips) AS total_trips FROM profile
