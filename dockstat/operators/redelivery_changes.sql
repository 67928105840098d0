-- redelivery_changes: expected result in DuckDB SQL
WITH ranked AS (
    SELECT file_name, delivery_id,
           row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS rn
    FROM trip_files
),
pairs AS (
    SELECT file_name, max(CASE WHEN rn = 2 THEN delivery_id END) AS previous_delivery_id,
           max(CASE WHEN rn = 1 THEN delivery_id END) AS latest_delivery_id
    FROM ranked GROUP BY file_name HAVING count(*) >= 2
),
latest_ids AS (SELECT DISTINCT p.file_name, r.record_id FROM pairs p JOIN trip_records r ON r.delivery_id = p.latest_delivery_id),
previous_ids AS (SELECT DISTINCT p.file_name, r.record_id FROM pairs p JOIN trip_records r ON r.delivery_id = p.previous_delivery_id),
both_sides AS (
    SELECT coalesce(l.file_name, o.file_name) AS file_name, l.record_id IS NOT NULL AS in_latest, o.record_id IS NOT NULL AS in_previous
    FROM latest_ids l FULL OUTER JOIN previous_ids o ON l.file_name = o.file_name AND l.record_id = o.record_id
)
SELECT p.file_name, p.previous_delivery_id, p.latest_delivery_id,
       CAST(coalesce(sum(CASE WHEN in_latest AND in_previous THEN 1 ELSE 0 END), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(CASE WHEN in_latest AND NOT in_previous THEN 1 ELSE 0 END), 0) AS BIGINT) AS added,
       CAST(coalesce(sum(CASE WHEN in_previous AND NOT in_latest THEN 1 ELSE 0 END), 0) AS BIGINT) AS removed
FROM pairs p LEFT JOIN both_sides b ON p.file_name = b.file_name
GROUP BY ALL
