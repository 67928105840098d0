"""The shared front of every job on delivered trip tables.

``current rows -> trips -> daily summary -> divisors``. A job that uses the summary
twice, for counts and for divisors, takes the stored one: the trip table is read
once, whatever the optimizer does to either branch.
"""

from pyspark.sql import DataFrame, SparkSession

from dockstat import workspace
from dockstat.operators import counts, deliveries, trips
from dockstat.sources import tables


def current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.current_trip_records(
        tables.trip_records(spark, tables_dir), tables.trip_files(spark, tables_dir)
    )


def dated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_start_dates(current_records(spark, tables_dir))


def current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trips_from_records(current_records(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.daily_station_summary(current_trips(spark, tables_dir))


def stored(summary: DataFrame) -> DataFrame:
    """The summary, computed and checkpointed; small next to the trips it came from."""
    workspace.shared_dir(summary.sparkSession)
    return summary.checkpoint()


def stored_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(daily_summary(spark, tables_dir))


def divisors_of(summary: DataFrame, distinct_dates: bool = False) -> DataFrame:
    if distinct_dates:
        return counts.weekday_divisors_distinct_dates(summary)
    return counts.weekday_divisors(counts.observed_days_by_batch(summary))
