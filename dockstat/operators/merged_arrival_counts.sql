-- merged_arrival_counts: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT weekday, station_id, trips FROM merged_arrivals
