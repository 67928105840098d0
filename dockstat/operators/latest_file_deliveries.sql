-- latest_file_deliveries: expected result in DuckDB SQL
SELECT file_name,
       arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id,
       max(landed_at) AS landed_at,
       CAST(count(*) AS BIGINT) AS deliveries,
       min(landed_at) AS first_landed_at
FROM trip_files GROUP BY file_name
