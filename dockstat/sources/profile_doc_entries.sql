-- profile_doc_entries: expected result in DuckDB SQL (after the profile_docs fragment)
SELECT direction, written_at, station_id, weekday, mean_trips FROM doc_entries
