-- Current trip rows, their start dates and the typed trips, in DuckDB SQL.
WITH current_files AS (
    SELECT delivery_id, file_name
    FROM (
        SELECT delivery_id, file_name,
               row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
        FROM trip_files
    )
    WHERE rn = 1
),
current_records AS (
    SELECT r.record_id, r.delivery_id, f.file_name, r.unplug_hourTime, r.idunplug_station, r.idplug_station,
           r.unplug_dock, r.plug_dock, r.travel_secs, r.rider_kind, r.age_band, r.postcode, r.rider_day_code
    FROM trip_records r JOIN current_files f ON r.delivery_id = f.delivery_id
),
trimmed AS (
    SELECT *, regexp_replace(unplug_hourTime, '^\s+|\s+$', '', 'g') AS start_trimmed
    FROM current_records
),
start_texts AS (
    SELECT *,
        CASE
            WHEN unplug_hourTime IS NULL THEN NULL
            WHEN (CASE WHEN json_valid(start_trimmed) THEN json_type(start_trimmed) END) = 'OBJECT' THEN
                CASE WHEN json_type(json_extract(start_trimmed, '$.*')[1]) = 'VARCHAR'
                     THEN json_extract_string(start_trimmed, '$.*')[1] END
            WHEN (CASE WHEN json_valid(start_trimmed) THEN json_type(start_trimmed) END) = 'ARRAY' THEN
                CASE WHEN json_type(start_trimmed, '$[0]') = 'VARCHAR'
                     THEN json_extract_string(start_trimmed, '$[0]') END
            ELSE unplug_hourTime
        END AS start_text
    FROM trimmed
),
dated AS (
    SELECT *,
        CASE WHEN regexp_matches(substr(start_text, 1, 10), '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}$')
             THEN try_cast(substr(start_text, 1, 4) || '-' || substr(start_text, 6, 2) || '-' || substr(start_text, 9, 2) AS DATE)
        END AS trip_date
    FROM start_texts
),
trips AS (
    SELECT file_name AS batch_id, trip_date, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday,
           idunplug_station AS origin_id, idplug_station AS destination_id
    FROM dated
    WHERE trip_date IS NOT NULL
),
summary AS (
    SELECT batch_id, trip_date, weekday, station_id,
           CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM (
        SELECT batch_id, trip_date, weekday, origin_id AS station_id, 1 AS dep, 0 AS arr FROM trips
        UNION ALL
        SELECT batch_id, trip_date, weekday, destination_id AS station_id, 0 AS dep, 1 AS arr FROM trips
    )
    GROUP BY ALL
),
divisors AS (
    SELECT weekday, CAST(count(*) AS BIGINT) AS days
    FROM (SELECT DISTINCT batch_id, trip_date, weekday FROM trips)
    GROUP BY weekday
),
distinct_divisors AS (
    SELECT weekday, CAST(count(DISTINCT trip_date) AS BIGINT) AS days FROM trips GROUP BY weekday
),
merged_departures AS (
    SELECT weekday, origin_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
),
merged_arrivals AS (
    SELECT weekday, destination_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
),
mean_departures AS (
    SELECT m.station_id, m.weekday, m.trips / d.days AS mean_trips
    FROM merged_departures m JOIN divisors d ON m.weekday = d.weekday
),
mean_arrivals AS (
    SELECT m.station_id, m.weekday, m.trips / d.days AS mean_trips
    FROM merged_arrivals m JOIN divisors d ON m.weekday = d.weekday
),
movements AS (
    SELECT station_id, weekday, CAST(sum(departures) AS BIGINT) AS departures,
           CAST(sum(arrivals) AS BIGINT) AS arrivals
    FROM summary GROUP BY ALL
),
profile AS (
    SELECT m.station_id, m.weekday, d.days, m.departures, m.arrivals,
           m.departures / d.days AS mean_departures, m.arrivals / d.days AS mean_arrivals,
           m.departures / d.days + m.arrivals / d.days AS mean_total
    FROM movements m JOIN divisors d ON m.weekday = d.weekday
)
