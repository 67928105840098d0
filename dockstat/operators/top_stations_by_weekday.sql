-- top_stations_by_weekday: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT weekday, CAST(rank AS INTEGER) AS rank, station_id, mean_total FROM (
    SELECT weekday, station_id, mean_total,
           row_number() OVER (PARTITION BY weekday ORDER BY mean_total DESC, station_id ASC) AS rank
    FROM profile WHERE station_id IS NOT NULL
) WHERE rank <= 10
