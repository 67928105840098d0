-- gather_weekday_means: expected result in DuckDB SQL (after the stored_logs fragment)
, merged AS (SELECT direction, weekday, station_id, CAST(sum(trips) AS BIGINT) AS trips FROM count_entries GROUP BY ALL)
SELECT m.direction, m.station_id, m.weekday, m.trips, d.days, m.trips / d.days AS mean_trips
FROM merged m JOIN coverage_days d ON m.weekday = d.weekday
