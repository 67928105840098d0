-- unknown_station_trips: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT station_id, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals
FROM summary WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM stations)
GROUP BY ALL
