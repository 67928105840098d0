"""Deliveries of trip files: which delivery of a file is current, and what a
re-delivery changed.

A file may land more than once; its latest delivery (latest ``landed_at``, ties
to the larger ``delivery_id``) replaces the earlier ones as a whole. The
delivery table has one row per delivery, so it stays small next to the trip
rows; joins against it are left to Spark's size-based broadcast choice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def _latest_first():
    return [F.col("landed_at").desc(), F.col("delivery_id").desc()]


def latest_file_deliveries(trip_files: DataFrame) -> DataFrame:
    """One row per file name: its current delivery, how often it was delivered
    and when it first landed."""
    order = F.struct("landed_at", "delivery_id")
    return trip_files.groupBy("file_name").agg(
        F.max_by("delivery_id", order).alias("delivery_id"),
        F.max_by("landed_at", order).alias("landed_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
    )


def current_deliveries(trip_files: DataFrame) -> DataFrame:
    """``delivery_id, file_name`` of each file's current delivery."""
    return latest_file_deliveries(trip_files).select("delivery_id", "file_name")


def current_trip_records(trip_records: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Trip rows of each file's current delivery, all columns plus ``file_name``.

    Rows of superseded deliveries and of deliveries unknown to the delivery
    table drop out; repeated rows stay repeated.
    """
    joined = trip_records.join(current_deliveries(trip_files), "delivery_id", "inner")
    return joined.select(*trip_records.columns[:2], "file_name", *trip_records.columns[2:])


def redelivery_changes(trip_files: DataFrame, trip_records: DataFrame) -> DataFrame:
    """For each re-delivered file, record ids kept, added and removed by its
    latest delivery against the delivery just before it."""
    ranked = trip_files.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("file_name").orderBy(*_latest_first()))
    ).where(F.col("_rank") <= 2)
    pairs = ranked.groupBy("file_name").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("delivery_id"))).alias("latest_delivery_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("delivery_id"))).alias("previous_delivery_id"),
    ).where(F.col("previous_delivery_id").isNotNull())
    sides = ranked.where(F.col("_rank") <= 2).join(pairs.select("file_name"), "file_name").select(
        "delivery_id", "file_name", (F.col("_rank") == 1).alias("_latest")
    )
    ids = (
        trip_records.select("delivery_id", "record_id")
        .join(sides, "delivery_id")
        .groupBy("file_name", "record_id")
        .agg(
            F.max(F.col("_latest").cast("int")).alias("_in_latest"),
            F.max((~F.col("_latest")).cast("int")).alias("_in_previous"),
        )
    )
    counted = ids.groupBy("file_name").agg(
        F.sum(F.col("_in_latest") * F.col("_in_previous")).alias("kept"),
        F.sum(F.col("_in_latest") * (1 - F.col("_in_previous"))).alias("added"),
        F.sum((1 - F.col("_in_latest")) * F.col("_in_previous")).alias("removed"),
    )
    return pairs.join(counted, "file_name", "left").select(
        "file_name",
        "previous_delivery_id",
        "latest_delivery_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("kept", "added", "removed")],
    )


def repeated_trip_records(trip_records: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of copies.

    Rows of one delivery with the same ``record_id`` are copies, so counting these two
    columns is enough."""
    return (
        trip_records.groupBy("record_id", "delivery_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_trip_records(dated_records: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Current rows dated before the period their delivery claims to cover."""
    periods = trip_files.select("delivery_id", "period_start")
    return (
        dated_records.join(periods, "delivery_id")
        .where(F.col("trip_date") < F.col("period_start"))
        .select(
            "record_id",
            "delivery_id",
            "file_name",
            "trip_date",
            "period_start",
            F.datediff("period_start", "trip_date").alias("days_early"),
        )
    )
