-- approx_daily_departure_quantiles: expected result in DuckDB SQL (after the delivered_trips fragment)
, n_dates AS (SELECT weekday, count(DISTINCT trip_date) AS n FROM trips GROUP BY ALL),
daily AS (
    SELECT origin_id AS station_id, weekday, trip_date, count(*) AS c FROM trips WHERE origin_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT d.*, n.n, row_number() OVER (PARTITION BY station_id, d.weekday ORDER BY c) AS r,
           count(*) OVER (PARTITION BY station_id, d.weekday) AS m
    FROM daily d JOIN n_dates n ON d.weekday = n.weekday
)
SELECT station_id, weekday, CAST(max(n) AS BIGINT) AS dates,
       CAST(coalesce(max(CASE WHEN r = ceil(0.5 * n) - (n - m) THEN c END), 0) AS BIGINT) AS median_departures,
       CAST(coalesce(max(CASE WHEN r = ceil(0.9 * n) - (n - m) THEN c END), 0) AS BIGINT) AS p90_departures
FROM ranked GROUP BY station_id, weekday
