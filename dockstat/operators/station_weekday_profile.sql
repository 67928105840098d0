-- station_weekday_profile: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT * FROM profile
