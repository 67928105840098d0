-- daily_station_stock_needs: expected result in DuckDB SQL (after the delivered_trips fragment)
, clocks AS (
    SELECT *, substr(start_text, 12, 2) AS h, substr(start_text, 15, 2) AS m,
           CASE WHEN length(start_text) < 18 THEN '00' ELSE substr(start_text, 18, 2) END AS s
    FROM dated WHERE trip_date IS NOT NULL AND travel_secs BETWEEN 0 AND 86400
),
moments AS (
    SELECT idunplug_station, idplug_station, travel_secs,
           trip_date + to_hours(CAST(h AS INTEGER)) + to_minutes(CAST(m AS INTEGER)) + to_seconds(CAST(s AS INTEGER)) AS start_at
    FROM clocks
    WHERE regexp_full_match(h, '[0-9]{2}') AND regexp_full_match(m, '[0-9]{2}') AND regexp_full_match(s, '[0-9]{2}')
      AND CAST(h AS INTEGER) < 24 AND CAST(m AS INTEGER) < 60 AND CAST(s AS INTEGER) < 60
),
steps AS (
    SELECT idunplug_station AS station_id, start_at AS moment, 1 AS dep, 0 AS arr FROM moments
    UNION ALL
    SELECT idplug_station, start_at + to_seconds(travel_secs), 0, 1 FROM moments
),
balances AS (
    SELECT station_id, CAST(moment AS DATE) AS movement_date, dep, arr,
           sum(arr - dep) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
    FROM steps WHERE station_id IS NOT NULL
)
SELECT station_id, movement_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed, CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed
FROM balances GROUP BY ALL
