-- observed_dates_by_batch: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT DISTINCT batch_id, trip_date, weekday FROM trips
