-- arrival_counts_by_batch: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT batch_id, weekday, destination_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
