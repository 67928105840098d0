-- trip_start_dates: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT record_id, delivery_id, file_name, start_text, trip_date, CAST(isodow(trip_date) - 1 AS INTEGER) AS weekday, strftime(trip_date, '%Y %m %d') AS calendar_day FROM dated
