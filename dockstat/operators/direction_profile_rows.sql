-- direction_profile_rows: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT 'departures' AS direction, station_id, weekday, mean_trips FROM mean_departures
UNION ALL
SELECT 'arrivals' AS direction, station_id, weekday, mean_trips FROM mean_arrivals
