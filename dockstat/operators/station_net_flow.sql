-- station_net_flow: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT station_id, weekday, mean_departures, mean_arrivals, mean_departures - mean_arrivals AS net_mean FROM profile
