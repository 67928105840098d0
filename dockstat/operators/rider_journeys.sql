-- rider_journeys: expected result in DuckDB SQL (after the delivered_trips fragment)
, clocks AS (
    SELECT DISTINCT delivery_id, record_id, rider_day_code, trip_date, idunplug_station, idplug_station, travel_secs,
           try_cast(substr(start_text, 12, 2) || ':' || substr(start_text, 15, 2) || ':' ||
                    CASE WHEN length(start_text) < 18 THEN '00' ELSE substr(start_text, 18, 2) END AS TIME) AS clock
    FROM dated
    WHERE trip_date IS NOT NULL AND travel_secs BETWEEN 0 AND 86400 AND rider_day_code IS NOT NULL
),
rides AS (
    SELECT *, epoch(trip_date + clock) AS start_at, epoch(trip_date + clock) + travel_secs AS end_at
    FROM clocks WHERE clock IS NOT NULL
),
gaps AS (
    SELECT *, CASE WHEN start_at <= 1800 + max(end_at) OVER (
               PARTITION BY rider_day_code, trip_date ORDER BY start_at, record_id, delivery_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
    FROM rides
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY rider_day_code, trip_date ORDER BY start_at, record_id, delivery_id
                               ROWS UNBOUNDED PRECEDING) AS journey_no
    FROM gaps
)
SELECT rider_day_code, trip_date, CAST(journey_no AS INTEGER) AS journey_no, count(*) AS trips,
       list(idunplug_station ORDER BY start_at, record_id, delivery_id)[1] AS origin_id,
       list(idplug_station ORDER BY start_at, record_id, delivery_id)[-1] AS destination_id,
       CAST(sum(travel_secs) AS BIGINT) AS ride_secs, CAST(max(end_at) - min(start_at) AS BIGINT) AS elapsed_secs
FROM numbered GROUP BY rider_day_code, trip_date, journey_no
