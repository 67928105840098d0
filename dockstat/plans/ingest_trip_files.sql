-- ingest_trip_files: expected result in DuckDB SQL (after the raw_lines fragment)
SELECT batch_id, 'departures' AS direction, weekday, origin_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
UNION ALL
SELECT batch_id, 'arrivals' AS direction, weekday, destination_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
