-- observed_days_by_batch: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT batch_id, weekday, CAST(count(DISTINCT trip_date) AS BIGINT) AS days FROM trips GROUP BY ALL
