-- Batch files of the landing folder and their valid trip lines, in DuckDB SQL.
WITH batch_lines AS (
    SELECT file_name, line_no, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t
    FROM trip_lines
    WHERE file_name LIKE '%json' AND file_name NOT LIKE '%/%'
),
objects AS (
    SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_object FROM batch_lines
),
fields AS (
    SELECT *,
        CASE WHEN is_object THEN json_type(t, '$.idunplug_station') END AS origin_type,
        CASE WHEN is_object THEN json_type(t, '$.idplug_station') END AS destination_type,
        CASE WHEN is_object THEN json_type(t, '$.unplug_hourTime') END AS start_type
    FROM objects
),
starts AS (
    SELECT *,
        CASE
            WHEN start_type = 'VARCHAR' THEN json_extract_string(t, '$.unplug_hourTime')
            WHEN start_type = 'OBJECT' THEN
                CASE WHEN json_type(json_extract(json_extract(t, '$.unplug_hourTime'), '$.*')[1]) = 'VARCHAR'
                     THEN json_extract_string(json_extract(t, '$.unplug_hourTime'), '$.*')[1] END
            WHEN start_type = 'ARRAY' THEN
                CASE WHEN json_type(t, '$.unplug_hourTime[0]') = 'VARCHAR'
                     THEN json_extract_string(t, '$.unplug_hourTime[0]') END
        END AS start_text
    FROM fields
),
classified AS (
    SELECT *,
        CASE WHEN regexp_matches(substr(start_text, 1, 10), '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}$')
             THEN try_cast(substr(start_text, 1, 4) || '-' || substr(start_text, 6, 2) || '-' || substr(start_text, 9, 2) AS DATE)
        END AS trip_date,
        coalesce(origin_type, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(destination_type, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AS stations_ok
    FROM starts
),
reasons AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN NOT stations_ok THEN 'bad_station'
             WHEN trip_date IS NULL THEN 'bad_start'
        END AS reason
    FROM classified
),
line_trips AS (
    SELECT file_name, line_no, start_text, trip_date, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday,
           CAST(json_extract(t, '$.idunplug_station') AS BIGINT) AS origin_id,
           CAST(json_extract(t, '$.idplug_station') AS BIGINT) AS destination_id
    FROM reasons
    WHERE reason IS NULL
),
trips AS (
    SELECT file_name AS batch_id, trip_date, weekday, origin_id, destination_id FROM line_trips
),
divisors AS (
    SELECT weekday, CAST(count(*) AS BIGINT) AS days
    FROM (SELECT DISTINCT batch_id, trip_date, weekday FROM trips)
    GROUP BY weekday
),
movements AS (
    SELECT station_id, weekday, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM (
        SELECT weekday, origin_id AS station_id, 1 AS dep, 0 AS arr FROM trips
        UNION ALL
        SELECT weekday, destination_id AS station_id, 0 AS dep, 1 AS arr FROM trips
    )
    GROUP BY ALL
),
profile AS (
    SELECT m.station_id, m.weekday, d.days, m.departures, m.arrivals,
           m.departures / d.days AS mean_departures, m.arrivals / d.days AS mean_arrivals,
           m.departures / d.days + m.arrivals / d.days AS mean_total
    FROM movements m JOIN divisors d ON m.weekday = d.weekday
)
