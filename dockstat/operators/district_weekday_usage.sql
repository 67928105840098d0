-- district_weekday_usage: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT s.district, p.weekday, CAST(count(*) AS BIGINT) AS stations,
       sum(p.mean_departures) AS mean_departures, sum(p.mean_arrivals) AS mean_arrivals, sum(p.mean_total) AS mean_total
FROM profile p JOIN stations s ON p.station_id = s.station_id GROUP BY ALL
