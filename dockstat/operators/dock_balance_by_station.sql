-- dock_balance_by_station: expected result in DuckDB SQL (after the delivered_trips fragment)
, uses AS (
    SELECT idunplug_station AS station_id, unplug_dock AS dock, 1 AS dep, 0 AS arr FROM dated WHERE trip_date IS NOT NULL
    UNION ALL
    SELECT idplug_station, plug_dock, 0, 1 FROM dated WHERE trip_date IS NOT NULL
    UNION ALL
    SELECT station_id, CAST(unnest(range(1, docks + 1)) AS INTEGER), 0, 0 FROM stations WHERE docks IS NOT NULL
),
docks AS (
    SELECT station_id, dock, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
    FROM uses WHERE station_id IS NOT NULL AND dock IS NOT NULL GROUP BY ALL
)
SELECT station_id, dock, departures, arrivals,
       (departures + arrivals) / nullif(sum(departures + arrivals) OVER (PARTITION BY station_id), 0) AS share
FROM docks
