-- trip_duration_quantiles: expected result in DuckDB SQL (after the delivered_trips fragment)
, timed AS (
    SELECT idunplug_station AS station_id, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday, travel_secs,
           CASE WHEN travel_secs BETWEEN 0 AND 86400 THEN travel_secs END AS secs
    FROM dated WHERE trip_date IS NOT NULL
)
SELECT station_id, weekday, count(secs) AS durations, count(travel_secs) - count(secs) AS excluded,
       count(*) - count(travel_secs) AS missing,
       quantile_disc(secs, 0.5) AS median_secs, quantile_disc(secs, 0.9) AS p90_secs
FROM timed GROUP BY ALL
