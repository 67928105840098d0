"""Stock needs, docks over time, forecasts and journeys. All trips here are made up."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from dockstat import jobs
from dockstat.operators import capacity, forecasts, journeys, trips
from dockstat.plans import delivered

DAY = datetime.date
RECORD = "record_id string, delivery_id long, unplug_hourTime string, idunplug_station long, idplug_station long, travel_secs long, rider_day_code string"


def _timed(spark, rows):
    records = spark.createDataFrame([(f"r{n}", 1, *row) for n, row in enumerate(rows)], RECORD)
    return trips.timed_trips(records, ["delivery_id", "record_id", "rider_day_code"])


def _rows(df):
    return {tuple(row) for row in df.collect()}


def test_times_of_day(spark):
    texts = {
        "2024-03-05T08:13:22.000+0100": (8, 13, 22),
        "2024/03/05 08:13": (8, 13, 0),
        "2024-03-05T08:13:": (8, 13, 0),
        "2024-03-05T08:13:2": None,
        "2024-03-05T24:00:00": None,
        "2024-03-05T08:60:00": None,
        "2024-03-05": None,
        "2024-02-30T08:13:22": None,
    }
    found = {row.origin_id: row.start_at for row in _timed(spark, [(text, n, None, 0, "x") for n, text in enumerate(texts)]).collect()}
    midnight = (DAY(2024, 3, 5) - DAY(1970, 1, 1)).days * 86_400
    assert found == {n: midnight + clock[0] * 3600 + clock[1] * 60 + clock[2] for n, clock in enumerate(texts.values()) if clock}
    assert _timed(spark, [("2024-03-05T08:13:22", 1, 2, secs, "x") for secs in (None, -1, 86_401)]).isEmpty()


def test_stock_needs_of_one_second_and_over_midnight(spark):
    rows = [
        ("2024-03-04T08:00:00", 1, 2, 600, "a"),
        ("2024-03-04T08:00:00", 1, None, 600, "b"),
        ("2024-03-04T07:50:00", 3, 1, 600, "c"),  # reaches station 1 in the second in which two bikes leave
        ("2024-03-04T09:00:00", 2, 1, 0, "d"),
        ("2024-03-04T09:10:00", None, 1, 60, "e"),
        ("2024-03-04T23:59:30", 2, 1, 60, "f"),  # arrives on the next day
    ]
    assert _rows(capacity.daily_station_stock_needs(_timed(spark, rows))) == {
        (1, DAY(2024, 3, 4), 2, 3, 1, 1),
        (1, DAY(2024, 3, 5), 0, 1, 0, 1),
        (2, DAY(2024, 3, 4), 2, 1, 1, 1),
        (3, DAY(2024, 3, 4), 1, 0, 1, 0),
    }


def test_docks_change_over_time(spark):
    summary = [("a", DAY(2024, 3, day), 0, station, 1, 1) for day in (4, 11, 18) for station in (1, 2, 3, None)] + [("b", DAY(2024, 3, 18), 0, 1, 5, 0), ("a", DAY(2024, 3, 25), 0, 4, 1, 0)]
    summary = spark.createDataFrame(summary, "batch_id string, trip_date date, weekday int, station_id long, departures long, arrivals long")
    history = [
        (1, DAY(2024, 3, 11), 10),  # opened after its first trip
        (1, DAY(2024, 3, 18), 20),
        (1, DAY(2025, 1, 1), 99),
        (2, DAY(2023, 1, 1), 10),
        (2, DAY(2024, 3, 5), 0),  # closed for works
        (2, DAY(2024, 3, 17), None),
        (3, DAY(2024, 3, 25), 10),  # no trip since it has docks
    ]
    history = spark.createDataFrame([*history, history[0]], "station_id long, valid_from date, docks int")
    # Station 1: 10 docks on the 11th, 20 on the 18th in both files and on the 25th, when nobody came.
    assert _rows(capacity.usage_per_dock(summary, history)) == {(1, 0, 70, 9, 9 / 70), (2, 0, 10, 2, 2 / 10)}
    assert capacity.usage_per_dock(summary.limit(0), history).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_weekday_mean(spark, data_root, scale):
    summary = delivered.stored_summary(spark, os.path.join(data_root, scale))
    rows = forecasts.station_departure_forecast(summary).toPandas()
    daily = summary.where("departures > 0").groupBy("trip_date", "weekday", "station_id").agg(F.sum("departures").alias("n")).toPandas()
    dates = sorted(daily.trip_date.unique())
    past, stations = daily[daily.trip_date < dates[-28]], daily[daily.trip_date < dates[-28]].station_id.dropna().unique()
    assert len(rows) == 28 * len(stations) == len(rows.drop_duplicates(["trip_date", "station_id"]))
    days = past.groupby("weekday").trip_date.nunique()
    mean = past.groupby(["station_id", "weekday"]).n.sum() / days.reindex(past.groupby(["station_id", "weekday"]).n.sum().index, level="weekday")
    plain = [mean.get((row.station_id, row.trip_date.weekday()), 0.0) for row in rows.itertuples()]
    actual = daily.groupby(["trip_date", "station_id"]).n.sum()
    assert [actual.get((row.trip_date, row.station_id), 0) for row in rows.itertuples()] == rows.actual.tolist()
    assert (rows.forecast >= 0).all() and (rows.forecast - rows.actual).abs().sum() <= (rows.actual - plain).abs().sum()


def test_forecast_of_a_steady_week_and_of_a_short_history(spark):
    first = DAY(2024, 1, 1)
    days = [first + datetime.timedelta(n) for n in range(28 + 70)]
    rows = [("a", day, day.weekday(), 7, day.weekday(), 0) for day in days] + [("a", day, day.weekday(), None, 10 - day.weekday(), 0) for day in days]
    summary = spark.createDataFrame(rows, "batch_id string, trip_date date, weekday int, station_id long, departures long, arrivals long")
    found = forecasts.station_departure_forecast(summary).collect()
    assert len(found) == 28 and all(abs(row.forecast - row.trip_date.weekday()) < 1e-9 and row.actual == row.trip_date.weekday() for row in found)
    assert forecasts.station_departure_forecast(summary.where(F.col("trip_date") < days[28])).isEmpty()
    assert forecasts.station_departure_forecast(summary.limit(0)).isEmpty()


def test_journeys_continue_after_short_changes(spark):
    rows = [
        ("2024-03-04T08:00:00", 1, 2, 3600, "a"),
        ("2024-03-04T08:10:00", 2, 3, 60, "a"),  # within the first ride
        ("2024-03-04T09:30:00", 3, None, 60, "a"),  # 1800 seconds after the latest end
        ("2024-03-04T10:01:01", 4, 5, 60, "a"),  # 1801 seconds after it
        ("2024-03-05T00:00:01", 4, 5, 60, "a"),
        ("2024-03-04T08:00:00", 1, 2, 60, None),
    ]
    timed = _timed(spark, rows)
    assert _rows(journeys.rider_journeys(timed.union(timed))) == {
        ("a", DAY(2024, 3, 4), 1, 3, 1, None, 3720, 5460),
        ("a", DAY(2024, 3, 4), 2, 1, 4, 5, 60, 60),
        ("a", DAY(2024, 3, 5), 1, 1, 4, 5, 60, 60),
    }


def test_every_usable_trip_is_in_one_journey(spark, data_root):
    folder = os.path.join(data_root, "odd")
    timed = trips.timed_trips(delivered.current_records(spark, folder), ["delivery_id", "record_id", "rider_day_code"])
    used = timed.where("rider_day_code IS NOT NULL").select("delivery_id", "record_id").distinct().count()
    assert jobs.rider_journeys(spark, folder).agg(F.sum("trips")).first()[0] == used
