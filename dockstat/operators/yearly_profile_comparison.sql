-- yearly_profile_comparison: expected result in DuckDB SQL (after the delivered_trips fragment)
, yearly_days AS (
    SELECT weekday, year(trip_date) AS y, CAST(count(*) AS BIGINT) AS days
    FROM (SELECT DISTINCT batch_id, trip_date, weekday FROM trips WHERE year(trip_date) IN (2023, 2024))
    GROUP BY ALL
),
yearly_moves AS (
    SELECT station_id, weekday,
           sum(CASE WHEN year(trip_date) = 2023 THEN departures + arrivals END) AS m2023,
           sum(CASE WHEN year(trip_date) = 2024 THEN departures + arrivals END) AS m2024
    FROM summary WHERE year(trip_date) IN (2023, 2024) GROUP BY ALL
),
means AS (
    SELECT m.station_id, m.weekday,
           CASE WHEN a.days IS NULL THEN NULL ELSE coalesce(m.m2023, 0) / a.days END AS mean_total_2023,
           CASE WHEN b.days IS NULL THEN NULL ELSE coalesce(m.m2024, 0) / b.days END AS mean_total_2024
    FROM yearly_moves m
    LEFT JOIN yearly_days a ON a.weekday = m.weekday AND a.y = 2023
    LEFT JOIN yearly_days b ON b.weekday = m.weekday AND b.y = 2024
)
SELECT station_id, weekday, mean_total_2023, mean_total_2024, mean_total_2024 - mean_total_2023 AS change FROM means
