-- daily_station_summary: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT batch_id AS file_name, trip_date, weekday, station_id, departures, arrivals FROM summary
