"""Each job on delivered trips reads the trip table once, also where it has many files."""

import os

import pytest
from pyspark.sql import DataFrame

from dockstat import jobs

ONE_SCAN = [
    "mean_departures",
    "mean_arrivals",
    "counts_with_divisors",
    "direction_profile_rows",
    "direction_balance_check",
    "profile_documents",
    "hourly_departure_profile",
    "running_profile_by_batch",
    "yearly_profile_comparison",
    "approx_daily_departure_quantiles",
    "stations_without_trips",
    "district_weekday_usage",
    "top_stations_by_weekday",
    "station_profile_clusters",
    "repeated_trip_records",
]


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory):
    """The smallest tables, with the trips in more files than the session has cores."""
    source, folder = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("tables")
    for name in os.listdir(source):
        if name != "trip_records.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    spark.read.parquet(f"{source}/trip_records.parquet").repartition(12).write.parquet(str(folder / "trip_records.parquet"))
    return str(folder)


def _scans(df: DataFrame) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return plan.count("trip_records.parquet")


@pytest.mark.parametrize("name", ONE_SCAN)
def test_one_scan_of_the_trips(spark, many_files, monkeypatch, name):
    stored, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def counted(df, *args, **options):
        stored.append(_scans(df))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", counted)
    result = getattr(jobs, name)(spark, many_files)
    assert sum(stored) + _scans(result) == 1
