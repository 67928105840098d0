-- Stored mean profile documents, unnested station first, in DuckDB SQL.
WITH doc_entries AS (
    SELECT direction, written_at, CAST(e[1] AS BIGINT) AS station_id, CAST(e[2] AS INTEGER) AS weekday,
           CAST(e[3] AS DOUBLE) AS mean_trips
    FROM (SELECT direction, written_at, unnest(CAST(value AS VARCHAR[][])) AS e FROM profile_docs)
),
doc_ranks AS (
    SELECT direction, written_at, dense_rank() OVER (PARTITION BY direction ORDER BY written_at DESC) AS version
    FROM (SELECT DISTINCT direction, written_at FROM profile_docs)
)
