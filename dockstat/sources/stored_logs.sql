-- Stored count and coverage logs, unnested, in DuckDB SQL.
WITH count_entries AS (
    SELECT direction, line_no, CAST(e[1] AS INTEGER) AS weekday, e[2] AS station_id, e[3] AS trips
    FROM (SELECT direction, line_no, unnest(CAST(value AS BIGINT[][])) AS e FROM count_logs)
),
coverage_entries AS (
    SELECT line_no, k AS key, CAST(json_extract(value, '$."' || k || '"') AS BIGINT) AS value
    FROM (SELECT line_no, value, unnest(json_keys(value)) AS k FROM coverage_log)
),
coverage_days AS (
    SELECT CAST(key AS INTEGER) AS weekday, CAST(sum(value) AS BIGINT) AS days
    FROM coverage_entries WHERE key IN ('0', '1', '2', '3', '4', '5', '6') GROUP BY ALL
)
