-- weekday_divisors: expected result in DuckDB SQL (after the delivered_trips fragment)
SELECT weekday, days FROM divisors
