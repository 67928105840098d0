-- counts_with_divisors: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT 'departures' AS direction, m.weekday, m.station_id, m.trips, d.days FROM merged_departures m JOIN divisors d ON m.weekday = d.weekday
UNION ALL
SELECT 'arrivals' AS direction, m.weekday, m.station_id, m.trips, d.days FROM merged_arrivals m JOIN divisors d ON m.weekday = d.weekday
