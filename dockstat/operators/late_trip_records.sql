-- late_trip_records: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT d.record_id, d.delivery_id, d.file_name, d.trip_date, f.period_start,
       CAST(f.period_start - d.trip_date AS INTEGER) AS days_early
FROM dated d JOIN trip_files f ON d.delivery_id = f.delivery_id
WHERE d.trip_date IS NOT NULL AND d.trip_date < f.period_start
