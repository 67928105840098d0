-- live_station_alerts: expected result in DuckDB SQL (after the delivered_trips fragment)
, clocks AS (
    SELECT idunplug_station, idplug_station, travel_secs, trip_date + try_cast(
               substr(start_text, 12, 2) || ':' || substr(start_text, 15, 2) || ':' ||
               CASE WHEN length(start_text) < 18 THEN '00' ELSE substr(start_text, 18, 2) END AS TIME) AS start_at
    FROM dated WHERE trip_date IS NOT NULL AND travel_secs BETWEEN 0 AND 86400
),
moves AS (
    SELECT idunplug_station AS station_id, start_at AS moment, 1 AS dep, 0 AS arr FROM clocks
    UNION ALL
    SELECT idplug_station, start_at + to_seconds(travel_secs), 0, 1 FROM clocks
)
SELECT station_id, CAST(moment AS DATE) AS movement_date, CAST(hour(moment) AS INTEGER) AS hour,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CASE WHEN sum(dep) > sum(arr) THEN 'emptying' ELSE 'filling' END AS alert
FROM moves WHERE station_id IS NOT NULL AND moment IS NOT NULL
GROUP BY ALL HAVING abs(sum(dep) - sum(arr)) >= 5
