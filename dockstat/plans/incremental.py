"""Incremental refresh of the station weekday profile as trip files land.

State lives under ``state_dir`` (a folder of the shared checkpoint folder):

* ``daily_state`` -- the daily summary of each file's applied delivery,
  partitioned by ``file_name``. Applying a delivery rewrites only its file's
  partition (dynamic partition overwrite), so a re-delivered file replaces
  everything it contributed and no other file's trips are reread;
* ``applied`` -- an append-only log of applied deliveries.

A run takes the pending deliveries (not yet in ``applied``) in landing order,
optionally at most ``max_deliveries`` of them. Per file only the latest of
them can matter, and only if it is later than the delivery the state already
holds for that file. Its partition is written first and the deliveries are
logged after, so a run stopped in between redoes the same idempotent overwrite
when restarted. The means are rebuilt from ``daily_state`` alone.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat.operators import counts, profiles, trips
from dockstat.sources import published
from dockstat.sources.logs import _read_or_empty

APPLIED = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

STATE = T.StructType(
    [
        T.StructField("trip_date", T.DateType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("departures", T.LongType()),
        T.StructField("arrivals", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)

_ORDER = ["landed_at", "delivery_id"]


def pending_deliveries(trip_files: DataFrame, applied: DataFrame, max_deliveries=None) -> DataFrame:
    """Deliveries not applied yet, in landing order (ties: smaller id first)."""
    pending = trip_files.select("delivery_id", "file_name", "landed_at").join(
        applied.select("delivery_id"), "delivery_id", "left_anti"
    )
    if max_deliveries is not None:
        pending = pending.orderBy(*_ORDER).limit(max_deliveries)
    return pending


def replacing_deliveries(pending: DataFrame, applied: DataFrame) -> DataFrame:
    """Per file, the latest pending delivery when it is later than the held one."""
    order = F.struct(*_ORDER)
    latest = pending.groupBy("file_name").agg(F.max(order).alias("_new"))
    held = applied.groupBy("file_name").agg(F.max(order).alias("_held"))
    return (
        latest.join(held, "file_name", "left")
        .where(F.col("_held").isNull() | (F.col("_new") > F.col("_held")))
        .select("file_name", F.col("_new.delivery_id").alias("delivery_id"))
    )


def records_of(trip_records: DataFrame, replacing: DataFrame) -> DataFrame:
    """The rows of the replacing deliveries, with their ``file_name``. The range of their ids is
    pushed into the scan, so files and row groups of applied deliveries are skipped."""
    low, high = replacing.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    return trip_records.where(F.col("delivery_id").between(low, high)).join(replacing, "delivery_id")


def daily_state(records: DataFrame, replacing: DataFrame) -> DataFrame:
    """Daily summary rows of the replacing deliveries, plus one empty marker
    row per file so that a delivery without valid trips still clears its
    file's partition."""
    summary = trips.daily_station_summary(trips.trips_from_records(records)).withColumnRenamed("batch_id", "file_name")
    with_delivery = summary.join(replacing, "file_name")
    markers = replacing.select(
        F.lit(None).cast("date").alias("trip_date"),
        F.lit(None).cast("int").alias("weekday"),
        F.lit(None).cast("long").alias("station_id"),
        F.lit(0).cast("long").alias("departures"),
        F.lit(0).cast("long").alias("arrivals"),
        "delivery_id",
        "file_name",
    )
    return with_delivery.select(*STATE.fieldNames()).unionByName(markers)


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored daily summary of all applied files (markers removed)."""
    state = _read_or_empty(spark, f"{state_dir}/daily_state", STATE)
    return state.where(F.col("trip_date").isNotNull()).withColumnRenamed("file_name", "batch_id")


def apply_deliveries(
    spark: SparkSession,
    trip_records: DataFrame,
    trip_files: DataFrame,
    state_dir: str,
    max_deliveries=None,
    summarise: Callable[[DataFrame, DataFrame], DataFrame] = daily_state,
    table: str = "daily_state",
) -> int:
    """Apply pending deliveries to the stored state; returns how many were applied.

    ``summarise`` makes the rows to keep from the records of the replacing deliveries and the
    list of these; it must return a row for each file, so that the file's partition of
    ``table`` is replaced."""
    applied_path = f"{state_dir}/applied"
    applied = _read_or_empty(spark, applied_path, APPLIED)
    staged = f"{state_dir}/pending"
    pending_deliveries(trip_files, applied, max_deliveries).write.mode("overwrite").parquet(staged)
    pending = spark.read.schema(APPLIED).parquet(staged)
    count = pending.count()
    if count == 0:
        return 0
    replacing = replacing_deliveries(pending, applied)
    (
        summarise(records_of(trip_records, replacing), replacing)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(f"{state_dir}/{table}")
    )
    pending.write.mode("append").parquet(applied_path)
    return count


def profile_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rebuild the profile from the stored state, without rereading trips."""
    state = read_state(spark, state_dir)
    divisors = counts.weekday_divisors(counts.observed_days_by_batch(state))
    return profiles.station_weekday_profile(state, divisors)


def incremental_profile_refresh(
    spark: SparkSession,
    trip_records: DataFrame,
    trip_files: DataFrame,
    state_dir: str,
    max_deliveries=None,
) -> DataFrame:
    """One run: apply pending deliveries, then write and return the profile.

    Each run writes a version of its own, so readers keep the last one until the next is whole."""
    apply_deliveries(spark, trip_records, trip_files, state_dir, max_deliveries)
    return published.publish(profile_from_state(spark, state_dir), f"{state_dir}/profile")
