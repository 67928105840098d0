-- weekday_share_of_week: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT station_id, weekday, mean_total, mean_total / sum(mean_total) OVER (PARTITION BY station_id) AS share FROM profile
