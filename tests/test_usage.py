"""Use of docks, routes and trip durations on a few made-up trips with known results."""

from datetime import date

import pytest

from dockstat.operators import counts, usage

MONDAY = date(2024, 3, 4)


@pytest.fixture(scope="module")
def trips(spark):
    rows = [  # origin, destination, docks, seconds
        (1, 2, 1, 5, 100),
        (1, 2, 1, None, 100),
        (1, 2, 3, 5, 300),
        (1, 1, None, 1, 86_401),
        (1, None, 1, None, -1),
        (1, 2, 1, 5, None),
        (None, 2, 9, 6, 86_400),
    ]
    schema = "batch_id string, trip_date date, weekday int, origin_id long, destination_id long, unplug_dock int, plug_dock int, travel_secs long"
    return spark.createDataFrame([("a", MONDAY, 0, *row) for row in rows], schema)


def _rows(df):
    return {tuple(row) for row in df.collect()}


def test_docks_without_use_are_listed(spark, trips):
    stations = spark.createDataFrame([(1, 2), (2, None), (3, 1), (4, 0)], "station_id long, docks int")
    assert _rows(usage.dock_balance_by_station(trips, stations)) == {
        (1, 1, 4, 1, 5 / 6),
        (1, 2, 0, 0, 0.0),
        (1, 3, 1, 0, 1 / 6),
        (2, 5, 0, 3, 3 / 4),
        (2, 6, 0, 1, 1 / 4),
        (3, 1, 0, 0, None),
    }


def test_routes_keep_unreturned_bikes(trips):
    routes = usage.route_counts(trips.union(trips.limit(0)))
    days = counts.weekday_divisors(counts.observed_days_by_batch(routes))
    assert _rows(usage.route_weekday_profile(routes, days)) == {(1, 2, 0, 4, 4.0), (1, 1, 0, 1, 1.0), (1, None, 0, 1, 1.0), (None, 2, 0, 1, 1.0)}


def test_durations_leave_out_impossible_ones(trips):
    assert _rows(usage.trip_duration_quantiles(trips)) == {(1, 0, 3, 2, 1, 100, 300), (None, 0, 1, 0, 0, 86_400, 86_400)}
    none = usage.trip_duration_quantiles(trips.where("travel_secs < 0"))
    assert _rows(none) == {(1, 0, 0, 1, 0, None, None)}
