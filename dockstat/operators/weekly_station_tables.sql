-- weekly_station_tables: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT weekday, station_id, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(departures) + sum(arrivals) AS BIGINT) AS total
FROM summary WHERE trip_date >= DATE '2024-01-08' AND trip_date < DATE '2024-01-15' GROUP BY ALL
