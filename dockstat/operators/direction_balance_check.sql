-- direction_balance_check: expected result in DuckDB SQL (after the delivered_trips fragment)
, per_day AS (SELECT weekday, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL),
dep AS (SELECT weekday, CAST(sum(trips) AS BIGINT) AS departures FROM merged_departures GROUP BY ALL),
arr AS (SELECT weekday, CAST(sum(trips) AS BIGINT) AS arrivals FROM merged_arrivals GROUP BY ALL)
SELECT p.weekday, p.trips, d.departures, a.arrivals,
       coalesce(p.trips = d.departures AND p.trips = a.arrivals, false) AS balanced
FROM per_day p LEFT JOIN dep d ON p.weekday = d.weekday LEFT JOIN arr a ON p.weekday = a.weekday
