-- stations_without_trips: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT s.station_id, CAST(w.weekday AS INTEGER) AS weekday, s.retired_on IS NOT NULL AS retired
FROM stations s CROSS JOIN range(7) w(weekday)
WHERE NOT EXISTS (SELECT 1 FROM profile p WHERE p.station_id = s.station_id AND p.weekday = w.weekday)
