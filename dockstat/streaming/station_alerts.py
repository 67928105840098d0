"""Alerts for hours in which a station empties or fills fast, kept current as trips arrive.

Trip records arrive as a stream of Parquet files. A streaming aggregate in Spark's checkpointed
state store counts each delivery's departures and arrivals per station and clock hour. Each
trigger derives the alerts from the whole state and publishes them as a new version, so an
alert that later trips undo is gone from it, and a trigger that is repeated after a restart
changes nothing. Only a file's latest delivery counts; which one that is, is looked up anew in
each trigger.

No watermark is set, as no trip is too late to count. The state is bounded by deliveries,
stations and hours, whatever the number of trips.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import schemas
from dockstat.operators import trips
from dockstat.sources import published

LEAST_DIFFERENCE = 5
ALERTS = "station_id long, movement_date date, hour int, departures long, arrivals long, alert string"


def hourly_movements(records: DataFrame) -> DataFrame:
    """``delivery_id, station_id, hour_no, departures, arrivals``; hours count from 1970."""
    moves = trips.timed_movements(trips.timed_trips(records, ["delivery_id"]), ["delivery_id"])
    return moves.groupBy("delivery_id", "station_id", F.floor(F.col("moment") / 3600).alias("hour_no")).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )


def station_alerts(hourly: DataFrame, current_deliveries: DataFrame, least: int = LEAST_DIFFERENCE) -> DataFrame:
    """Hours in which a station's departures and arrivals differ by ``least`` or more."""
    counted = (
        hourly.join(current_deliveries.select("delivery_id"), "delivery_id")
        .groupBy("station_id", "hour_no")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .where(F.abs(F.col("departures") - F.col("arrivals")) >= least)
    )
    return counted.select(
        "station_id",
        trips.date_of(F.col("hour_no") * 3600).alias("movement_date"),
        F.pmod("hour_no", F.lit(24)).cast("int").alias("hour"),
        "departures",
        "arrivals",
        F.when(F.col("departures") > F.col("arrivals"), "emptying").otherwise("filling").alias("alert"),
    )


def start_station_alerts(
    spark: SparkSession,
    source: str,
    current_deliveries: Callable[[], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger=None,
    available_now: bool = True,
):
    """Start the query that keeps the alert table under ``out_dir`` and return its handle.

    ``source`` is a folder of Parquet files of trip records, or a glob of them. With
    ``available_now`` the query processes what is there and stops."""
    reader = spark.readStream.schema(schemas.TRIP_RECORDS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    publish = published.Publisher(f"{out_dir}/alerts")
    writer = (
        hourly_movements(reader.parquet(source))
        .writeStream.outputMode("complete")
        .foreachBatch(lambda hourly, epoch: publish(station_alerts(hourly, current_deliveries()), epoch))
        .option("checkpointLocation", f"{checkpoint_dir}/alerts")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts after the last trigger that finished; none before the first."""
    if published.current_version(spark, f"{out_dir}/alerts") is None:
        return spark.createDataFrame([], ALERTS)
    return published.read(spark, f"{out_dir}/alerts")
