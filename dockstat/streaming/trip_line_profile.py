"""Streaming station weekday profile over arriving trip lines.

Lines arrive as a stream of ``file_name, line_no, value`` rows (a folder of
Parquet files). Two queries share the parsing:

* rejected lines of batch files are appended to a quarantine table;
* valid trips feed a streaming aggregate -- the daily summary per batch, date
  and station -- kept in Spark's checkpointed state store. Each trigger hands
  the complete summary to ``foreachBatch``, which rebuilds the profile from it
  and publishes it as a new version; a running job keeps its last two.

No watermark is set: no line is too late, because the summary is keyed by
batch and date, not by arrival time, and its size is bounded by batches x
dates x stations. The checkpoints make a restart resume after the last
committed trigger, and rewriting the profile from the complete state is
idempotent, so a replayed trigger changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat import schemas
from dockstat.operators import counts, profiles, trips
from dockstat.sources import published, raw_lines


def _profile_writer(profile_path: str):
    publish = published.Publisher(profile_path)

    def write(summary: DataFrame, epoch_id: int) -> None:
        summary.persist()
        divisors = counts.weekday_divisors(counts.observed_days_by_batch(summary))
        publish(profiles.station_weekday_profile(summary, divisors), epoch_id)
        summary.unpersist()

    return write


def start_trip_line_profile(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger=None,
    available_now: bool = True,
):
    """Start the quarantine and profile queries; returns both query handles.

    ``source`` is a folder of Parquet files of trip lines (or a glob of them). With ``available_now`` the queries process
    what is there and stop.
    """
    reader = spark.readStream.schema(schemas.TRIP_LINES)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    classified = raw_lines.classify_lines(raw_lines.batch_lines(reader.parquet(source)))

    def timed(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")

    quarantine = timed(
        classified.where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "value", "reason")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .outputMode("append")
    ).start()

    valid = classified.where(F.col("reason").isNull()).select(
        F.col("file_name").alias("batch_id"), "trip_date", "weekday", "origin_id", "destination_id"
    )
    summary = trips.daily_station_summary(valid)
    profile = timed(
        summary.writeStream.outputMode("complete")
        .foreachBatch(_profile_writer(f"{out_dir}/profile"))
        .option("checkpointLocation", f"{checkpoint_dir}/profile")
    ).start()
    return quarantine, profile


def run_to_completion(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger=None,
) -> DataFrame:
    """Process every line currently in ``source`` and return the profile table."""
    started = start_trip_line_profile(
        spark, source, out_dir, checkpoint_dir, max_files_per_trigger
    )
    for query in started:
        query.awaitTermination()
    return read_profile(spark, out_dir)


def read_profile(spark: SparkSession, out_dir: str) -> DataFrame:
    """The profile of the last trigger that finished; it stays while the next one is written."""
    return published.read(spark, f"{out_dir}/profile")
