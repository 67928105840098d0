-- repeated_trip_records: expected result in DuckDB SQL
SELECT record_id, delivery_id, CAST(count(*) AS BIGINT) AS copies
FROM trip_records
GROUP BY record_id, delivery_id, unplug_hourTime, idunplug_station, idplug_station, unplug_dock, plug_dock,
         travel_secs, rider_kind, age_band, postcode, rider_day_code
HAVING count(*) > 1
