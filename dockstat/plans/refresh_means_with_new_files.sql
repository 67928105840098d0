-- refresh_means_with_new_files: expected result in DuckDB SQL (after the stored_logs and raw_lines fragments)
, new_counts AS (
    SELECT 'departures' AS direction, weekday, origin_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
    UNION ALL
    SELECT 'arrivals' AS direction, weekday, destination_id AS station_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
),
all_counts AS (
    SELECT direction, weekday, station_id, trips FROM count_entries
    UNION ALL
    SELECT direction, weekday, station_id, trips FROM new_counts
),
merged AS (SELECT direction, weekday, station_id, CAST(sum(trips) AS BIGINT) AS trips FROM all_counts GROUP BY ALL),
all_days AS (SELECT weekday, days FROM coverage_days UNION ALL SELECT weekday, days FROM divisors),
days_total AS (SELECT weekday, CAST(sum(days) AS BIGINT) AS days FROM all_days GROUP BY ALL)
SELECT m.direction, m.station_id, m.weekday, m.trips, d.days, m.trips / d.days AS mean_trips
FROM merged m JOIN days_total d ON m.weekday = d.weekday
