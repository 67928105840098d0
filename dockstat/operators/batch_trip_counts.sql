-- batch_trip_counts: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT file_name AS batch_id, CAST(count(trip_date) AS BIGINT) AS trips FROM dated GROUP BY ALL
