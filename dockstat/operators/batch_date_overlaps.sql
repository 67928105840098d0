-- batch_date_overlaps: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT trip_date, weekday, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches, CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY trip_date, weekday HAVING count(DISTINCT batch_id) >= 2
