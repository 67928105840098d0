-- usage_per_dock: expected result in DuckDB SQL (after the delivered_trips fragment)
, dates AS (SELECT DISTINCT batch_id, trip_date, weekday FROM trips),
stations_asked AS (SELECT DISTINCT station_id FROM dock_history),
sized AS (
    SELECT g.batch_id, g.trip_date, g.weekday, g.station_id, h.docks
    FROM (SELECT * FROM dates CROSS JOIN stations_asked) g
    ASOF JOIN (SELECT DISTINCT * FROM dock_history) h ON g.station_id = h.station_id AND g.trip_date >= h.valid_from
    WHERE h.docks >= 1
),
days AS (SELECT station_id, weekday, CAST(sum(docks) AS BIGINT) AS dock_days FROM sized GROUP BY ALL),
used AS (
    SELECT station_id, weekday, CAST(sum(departures + arrivals) AS BIGINT) AS movements
    FROM summary JOIN sized USING (batch_id, trip_date, weekday, station_id) GROUP BY ALL
)
SELECT station_id, weekday, dock_days, movements, movements / dock_days AS usage_per_dock
FROM used JOIN days USING (station_id, weekday)
