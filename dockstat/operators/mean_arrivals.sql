-- mean_arrivals: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT station_id, weekday, mean_trips FROM mean_arrivals
