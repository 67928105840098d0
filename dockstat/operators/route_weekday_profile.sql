-- route_weekday_profile: expected result in DuckDB SQL (after the delivered_trips fragment)
, routes AS (
    SELECT origin_id, destination_id, weekday, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
)
SELECT r.origin_id, r.destination_id, r.weekday, r.trips, r.trips / d.days AS mean_trips
FROM routes r JOIN divisors d ON r.weekday = d.weekday
