-- running_profile_by_batch: expected result in DuckDB SQL (after the delivered_trips fragment)
, steps AS (
    SELECT f.file_name, CAST(row_number() OVER (ORDER BY t.landed_at, t.delivery_id) AS INTEGER) AS step
    FROM current_files f JOIN trip_files t ON f.delivery_id = t.delivery_id
),
stepped AS (SELECT s.*, st.step FROM summary s JOIN steps st ON s.batch_id = st.file_name),
first_seen AS (SELECT station_id, weekday, min(step) AS first_step FROM stepped GROUP BY ALL),
grid AS (
    SELECT f.station_id, f.weekday, st.step, st.file_name FROM first_seen f JOIN steps st ON st.step >= f.first_step
),
moves AS (
    SELECT g.step, g.file_name, g.station_id, g.weekday,
           (SELECT sum(departures) FROM stepped s WHERE s.station_id IS NOT DISTINCT FROM g.station_id AND s.weekday = g.weekday AND s.step <= g.step) AS dep,
           (SELECT sum(arrivals) FROM stepped s WHERE s.station_id IS NOT DISTINCT FROM g.station_id AND s.weekday = g.weekday AND s.step <= g.step) AS arr
    FROM grid g
),
step_days AS (
    SELECT st.step, w.weekday,
           (SELECT count(*) FROM (SELECT DISTINCT batch_id, trip_date, weekday FROM stepped) x JOIN steps y ON x.batch_id = y.file_name
            WHERE x.weekday = w.weekday AND y.step <= st.step) AS days
    FROM steps st CROSS JOIN range(7) w(weekday)
)
SELECT m.step, m.file_name, m.station_id, CAST(m.weekday AS INTEGER) AS weekday, CAST(d.days AS BIGINT) AS days,
       m.dep / d.days + m.arr / d.days AS mean_total
FROM moves m JOIN step_days d ON m.step = d.step AND m.weekday = d.weekday
