-- mean_profile_distinct_dates: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT m.station_id, m.weekday, d.days, m.departures, m.arrivals,
       m.departures / d.days AS mean_departures, m.arrivals / d.days AS mean_arrivals,
       m.departures / d.days + m.arrivals / d.days AS mean_total
FROM movements m JOIN distinct_divisors d ON m.weekday = d.weekday
