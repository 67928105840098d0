-- station_week_matrix: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT station_id,
       coalesce(max(CASE WHEN weekday = 0 THEN mean_total END), 0.0) AS mon,
       coalesce(max(CASE WHEN weekday = 1 THEN mean_total END), 0.0) AS tue,
       coalesce(max(CASE WHEN weekday = 2 THEN mean_total END), 0.0) AS wed,
       coalesce(max(CASE WHEN weekday = 3 THEN mean_total END), 0.0) AS thu,
       coalesce(max(CASE WHEN weekday = 4 THEN mean_total END), 0.0) AS fri,
       coalesce(max(CASE WHEN weekday = 5 THEN mean_total END), 0.0) AS sat,
       coalesce(max(CASE WHEN weekday = 6 THEN mean_total END), 0.0) AS sun,
       coalesce(max(CASE WHEN weekday = 0 THEN mean_total END), 0.0) + coalesce(max(CASE WHEN weekday = 1 THEN mean_total END), 0.0)
       + coalesce(max(CASE WHEN weekday = 2 THEN mean_total END), 0.0) + coalesce(max(CASE WHEN weekday = 3 THEN mean_total END), 0.0)
       + coalesce(max(CASE WHEN weekday = 4 THEN mean_total END), 0.0) + coalesce(max(CASE WHEN weekday = 5 THEN mean_total END), 0.0)
       + coalesce(max(CASE WHEN weekday = 6 THEN mean_total END), 0.0) AS week_total
FROM profile GROUP BY station_id
