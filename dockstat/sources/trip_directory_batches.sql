-- trip_directory_batches: expected result in DuckDB SQL (after the raw_lines fragment)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS trips FROM reasons GROUP BY file_name
