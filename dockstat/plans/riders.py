"""Different riders by station and month, from small summaries of each trip file.

A file's summary has one sketch of rider codes (HyperLogLog) for each station and month. A
sketch has at most a fixed size, however many trips it covers, and merging sketches gives the
sketch of all their trips, so the months are estimated from the summaries alone. State lives
under ``state_dir`` as :mod:`dockstat.plans.incremental` keeps it: one partition for each file,
which a later delivery of the file overwrites, and a log of the deliveries applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.operators import trips
from dockstat.plans import incremental
from dockstat.sources.logs import _read_or_empty

SKETCHES = "station_id long, month date, riders binary, file_name string"
#: Cells of a sketch, as a power of two. The usual error is 0.7 % of the riders.
SKETCH_BITS = 14


def rider_sketches(records: DataFrame) -> DataFrame:
    """``file_name, station_id, month, riders``: a sketch of the rider codes seen at each station.

    A trip uses its origin and its destination; ends without a station and trips without a
    rider code are left out. Each task sends one sketch for a station, however busy it is."""
    used = trips.trips_from_records(records.where(F.col("rider_day_code").isNotNull()), ["rider_day_code"])
    stations = F.explode(F.array_distinct(F.array("origin_id", "destination_id"))).alias("station_id")
    seen = used.select(F.col("batch_id").alias("file_name"), stations, F.trunc("trip_date", "month").alias("month"), "rider_day_code")
    return (
        seen.where(F.col("station_id").isNotNull())
        .groupBy("file_name", "station_id", "month")
        .agg(F.hll_sketch_agg("rider_day_code", SKETCH_BITS).alias("riders"))
    )


def monthly_station_riders(spark: SparkSession, trip_records: DataFrame, trip_files: DataFrame, state_dir: str, max_deliveries=None) -> DataFrame:
    """Add the files that landed since the last run, then estimate ``riders`` per station and month."""

    def summary(records: DataFrame, replacing: DataFrame) -> DataFrame:
        # A file without riders keeps one row of nulls, which clears what it had before.
        return replacing.join(rider_sketches(records), "file_name", "left").select("station_id", "month", "riders", "file_name")

    incremental.apply_deliveries(spark, trip_records, trip_files, state_dir, max_deliveries, summary, "rider_sketches")
    sketches = _read_or_empty(spark, f"{state_dir}/rider_sketches", SKETCHES)
    merged = sketches.where(F.col("riders").isNotNull()).groupBy("station_id", "month").agg(F.hll_union_agg("riders").alias("riders"))
    return merged.select("station_id", "month", F.hll_sketch_estimate("riders").alias("riders"))
