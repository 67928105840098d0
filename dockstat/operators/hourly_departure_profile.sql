-- hourly_departure_profile: expected result in DuckDB SQL (after the delivered_trips fragment)
, hours AS (
    SELECT file_name AS batch_id, trip_date, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday,
           CASE WHEN regexp_matches(substr(start_text, 12, 2), '^[0-9]{2}$') AND CAST(substr(start_text, 12, 2) AS INTEGER) <= 23
                THEN CAST(substr(start_text, 12, 2) AS INTEGER) END AS hour,
           idunplug_station AS origin_id
    FROM dated WHERE trip_date IS NOT NULL
),
counted AS (
    SELECT weekday, origin_id AS station_id, hour, CAST(count(*) AS BIGINT) AS trips
    FROM hours WHERE hour IS NOT NULL GROUP BY ALL
)
SELECT c.station_id, c.weekday, c.hour, c.trips AS departures, c.trips / d.days AS mean_departures
FROM counted c JOIN divisors d ON c.weekday = d.weekday
