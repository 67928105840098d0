-- approx_top_origins: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT origin_id AS station_id, CAST(count(*) AS BIGINT) AS approx_trips,
       count(*) / (SELECT count(*) FROM trips) AS share
FROM trips WHERE origin_id IS NOT NULL GROUP BY origin_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM trips)
