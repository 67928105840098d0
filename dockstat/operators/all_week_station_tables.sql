-- all_week_station_tables: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT CAST(trip_date - weekday AS DATE) AS week_start, weekday, station_id,
       CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(departures) + sum(arrivals) AS BIGINT) AS total
FROM summary GROUP BY ALL
