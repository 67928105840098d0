"""Riders' successive trips linked into journeys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_CHANGE_SECS = 1800


def rider_journeys(timed: DataFrame, longest_change: int = LONGEST_CHANGE_SECS) -> DataFrame:
    """One row for each journey of a rider on a date, single trips included.

    ``timed`` are trips from :func:`dockstat.operators.trips.timed_trips` with ``delivery_id,
    record_id`` and ``rider_day_code``. A trip continues the rider's journey if it starts at most
    ``longest_change`` seconds after the latest end in it. Rows of the same record are one trip.
    All steps share one shuffle and one sort by rider and date."""
    rider = ["rider_day_code", "trip_date"]
    order = ["start_at", "record_id", "delivery_id"]
    by_time = Window.partitionBy(*rider).orderBy(*order)
    is_copy = (F.lag("record_id").over(by_time) == F.col("record_id")) & (F.lag("delivery_id").over(by_time) == F.col("delivery_id"))
    once = timed.where(F.col("rider_day_code").isNotNull()).withColumn("is_copy", F.coalesce(is_copy, F.lit(False))).where("NOT is_copy")
    # A new journey starts after every earlier end, so the latest end of all is that of the journey before.
    latest = F.max("end_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = once.withColumn("opens", F.coalesce(F.col("start_at") > latest + longest_change, F.lit(True)).cast("int"))
    numbered = opens.withColumn("journey_no", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    place = F.struct(*order)
    return numbered.groupBy(*rider, "journey_no").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min_by("origin_id", place).alias("origin_id"),
        F.max_by("destination_id", place).alias("destination_id"),
        F.sum(F.col("end_at") - F.col("start_at")).alias("ride_secs"),
        (F.max("end_at") - F.min("start_at")).alias("elapsed_secs"),
    )
