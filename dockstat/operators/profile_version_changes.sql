-- profile_version_changes: expected result in DuckDB SQL (after the profile_docs fragment)
, versions AS (
    SELECT e.direction, r.version, e.station_id, e.weekday, sum(e.mean_trips) AS mean_trips
    FROM doc_entries e JOIN doc_ranks r ON e.direction = r.direction AND e.written_at = r.written_at
    WHERE r.version <= 2 GROUP BY ALL
),
old AS (SELECT * FROM versions WHERE version = 2),
new AS (SELECT * FROM versions WHERE version = 1 AND direction IN (SELECT direction FROM old))
SELECT coalesce(o.direction, n.direction) AS direction, coalesce(o.station_id, n.station_id) AS station_id,
       coalesce(o.weekday, n.weekday) AS weekday, o.mean_trips AS old_mean, n.mean_trips AS new_mean,
       coalesce(n.mean_trips, 0.0) - coalesce(o.mean_trips, 0.0) AS change
FROM old o FULL OUTER JOIN new n
  ON o.direction = n.direction AND o.station_id IS NOT DISTINCT FROM n.station_id AND o.weekday = n.weekday
