-- start_text_quality: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT CASE WHEN unplug_hourTime IS NULL THEN 'missing'
            WHEN (CASE WHEN json_valid(start_trimmed) THEN json_type(start_trimmed) END) = 'OBJECT' THEN 'object'
            WHEN (CASE WHEN json_valid(start_trimmed) THEN json_type(start_trimmed) END) = 'ARRAY' THEN 'array'
            ELSE 'text' END AS start_form,
       trip_date IS NOT NULL AS valid, CAST(count(*) AS BIGINT) AS rows
FROM dated GROUP BY ALL
