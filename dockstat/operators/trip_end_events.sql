-- trip_end_events: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT batch_id, 'departures' AS direction, weekday, origin_id AS station_id FROM trips
UNION ALL
SELECT batch_id, 'arrivals' AS direction, weekday, destination_id AS station_id FROM trips
