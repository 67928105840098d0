-- current_trip_records: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT record_id, delivery_id, file_name, unplug_hourTime, idunplug_station, idplug_station, unplug_dock, plug_dock, travel_secs, rider_kind, age_band, postcode, rider_day_code FROM current_records
