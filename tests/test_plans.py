"""Physical plans stay JVM-side and share their scans."""

import os
import re

import pytest
from pyspark.sql import functions as F

from dockstat import jobs
from dockstat.operators import profiles, trips
from dockstat.plans import delivered
from dockstat.sources import tables


def plan_text(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "name",
    ["station_weekday_profile", "mean_total_usage", "parse_trip_lines", "trip_start_dates", "approx_daily_departure_quantiles"],
)
def test_no_python_in_the_row_path(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_profile_scans_trips_once_and_broadcasts_divisors(spark, small):
    summary = delivered.daily_summary(spark, small)
    df = profiles.station_weekday_profile(summary, delivered.divisors_of(summary))
    text = plan_text(df)
    assert text.count("trip_records.parquet") == 1
    assert "ReusedExchange" in text
    assert "BroadcastHashJoin" in text
    assert "Generate" in text and all("*(" in line for line in text.splitlines() if "Generate inline" in line)


def test_reading_trips_takes_code_that_the_jvm_compiles(spark, small):
    """The JVM only interprets methods of more than 8000 bytes."""
    records = tables.trip_records(spark, small).withColumn("file_name", F.lit("a.json"))
    plan = trips.trips_from_records(records)._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", debug.codegenString(plan))]
    assert sizes and max(sizes) <= 8000


def test_scan_reads_only_needed_columns(spark, small):
    df = jobs.mean_departures(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "rider_day_code" not in text and "postcode" not in text
