-- combine_stored_profiles: expected result in DuckDB SQL (after the profile_docs fragment)
, latest AS (
    SELECT e.* FROM doc_entries e JOIN doc_ranks r ON e.direction = r.direction AND e.written_at = r.written_at WHERE r.version = 1
),
combined AS (
    SELECT station_id, weekday,
           sum(CASE WHEN direction = 'departures' THEN mean_trips END) AS mean_departures,
           sum(CASE WHEN direction = 'arrivals' THEN mean_trips END) AS mean_arrivals
    FROM latest GROUP BY ALL
)
SELECT station_id, weekday, mean_departures, mean_arrivals,
       CASE WHEN mean_departures IS NULL THEN mean_arrivals WHEN mean_arrivals IS NULL THEN mean_departures
            ELSE mean_departures + mean_arrivals END AS mean_total
FROM combined
