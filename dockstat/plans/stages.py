"""The three staged jobs of the per-file pipeline, and the whole job on raw files.

1. :func:`ingest_trip_files` -- raw trip files to per-batch counts, appended to
   the count and coverage logs;
2. :func:`gather_weekday_means` -- logs to per-direction weekday means;
3. :func:`combine_stored_profiles` -- stored direction profiles to total usage.

Stages hand over through stored tables, as separate runs would. Inside a stage
the trips are reduced once to the daily summary, which is written before it is
branched into counts, divisors and log lines: the raw text is parsed once and
the lineage of everything after it starts at a small table.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockstat.operators import counts, profiles, trips
from dockstat.sources import logs, raw_lines

log = logging.getLogger(__name__)

DIRECTIONS = ("departures", "arrivals")


def write_summary(summary: DataFrame, path: str) -> DataFrame:
    """Store a daily summary and read it back: the cut in the lineage."""
    summary.write.mode("overwrite").parquet(path)
    return summary.sparkSession.read.parquet(path)


def _batch_trips(summary: DataFrame) -> DataFrame:
    return summary.groupBy("batch_id").agg(F.sum("departures").cast("long").alias("trips"))


def _stacked_counts(summary: DataFrame) -> DataFrame:
    return counts.counts_by_batch(summary, "departures").select(
        "batch_id", F.lit("departures").alias("direction"), "weekday", "station_id", "trips"
    ).unionByName(
        counts.counts_by_batch(summary, "arrivals").select(
            "batch_id", F.lit("arrivals").alias("direction"), "weekday", "station_id", "trips"
        )
    )


def _with_empty_batches(batches: DataFrame, lines: DataFrame, **empty: str) -> DataFrame:
    """A line for every batch; those without a valid trip get the empty one."""
    joined = batches.join(lines, "batch_id", "left")
    return joined.select("batch_id", *(F.coalesce(name, F.lit(text)).alias(name) for name, text in empty.items()))


def ingest_summary(spark: SparkSession, summary: DataFrame, batches: DataFrame, log_dir: str, run_dir: str) -> DataFrame:
    """Append the log lines of all ``batches``, counted in a stored daily summary."""
    departure_lines, arrival_lines = (
        _with_empty_batches(
            batches, logs.count_log_lines(counts.counts_by_batch(summary, direction), direction), direction=direction, line="[]"
        )
        for direction in DIRECTIONS
    )
    coverage_lines = _with_empty_batches(
        batches,
        logs.coverage_log_lines(counts.observed_days_by_batch(summary), _batch_trips(summary)),
        line=f'{{"{logs.TRIP_COUNT_KEY}":0}}',
    )
    return logs.append_logs(
        spark,
        f"{log_dir}/count_logs",
        f"{log_dir}/coverage_log",
        departure_lines,
        arrival_lines,
        coverage_lines,
        f"{run_dir}/line_numbers",
    )


def ingest_trip_files(spark: SparkSession, lines: DataFrame, log_dir: str, run_dir: str) -> DataFrame:
    """Stage one: count departures and arrivals per batch file, weekday and station.

    ``lines`` are the landing folder's lines (see
    :func:`dockstat.sources.raw_lines.read_landing_folder`); only batch files
    count and malformed lines are dropped. Appends one departures, one arrivals
    and one coverage line per batch to the logs under ``log_dir`` and returns
    ``batch_id, direction, weekday, station_id, trips``.
    """
    summary = write_summary(
        trips.daily_station_summary(raw_lines.trips_from_lines(lines)), f"{run_dir}/summary"
    )
    batches = raw_lines.batch_lines(lines).select(F.col("file_name").alias("batch_id")).distinct()
    ingest_summary(spark, summary, write_summary(batches, f"{run_dir}/batches"), log_dir, run_dir)
    return _stacked_counts(summary)


def store_parsed_lines(lines: DataFrame, out_dir: str, places: Sequence[str] = ()) -> DataFrame:
    """Typed trips of the batch files' valid lines. Trips and rejected lines are written in one
    pass, as two partitions, with the columns ``places``; only rejected lines keep their text."""
    parsed = raw_lines.classify_lines(raw_lines.batch_lines(lines)).withColumn("rejected", F.col("reason").isNotNull())
    text = F.when(F.col("rejected"), F.col("value")).alias("value")
    kept = parsed.select("file_name", "line_no", text, *places, "start_text", "trip_date", "weekday", "origin_id", "destination_id", "reason", "rejected")
    kept.write.mode("overwrite").partitionBy("rejected").parquet(f"{out_dir}/lines")
    stored = lines.sparkSession.read.parquet(f"{out_dir}/lines").where(~F.col("rejected"))
    return stored.select("file_name", "line_no", "start_text", "trip_date", "weekday", "origin_id", "destination_id")


def means_from_logs(count_log: DataFrame, coverage_log: DataFrame) -> DataFrame:
    """Per direction, station and weekday: summed counts, summed days, mean."""
    merged = (
        logs.count_log_entries(count_log)
        .groupBy("direction", "weekday", "station_id")
        .agg(F.sum("trips").cast("long").alias("trips"))
    )
    days = logs.coverage_days(logs.coverage_log_entries(coverage_log))
    return counts.attach_divisors(merged, days).select(
        "direction",
        "station_id",
        "weekday",
        "trips",
        "days",
        (F.col("trips") / F.col("days")).alias("mean_trips"),
    )


def write_direction_profiles(means: DataFrame, out_dir: str) -> None:
    """Overwrite one mean profile table per direction."""
    for direction in DIRECTIONS:
        means.where(F.col("direction") == direction).select("station_id", "weekday", "mean_trips").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/mean_{direction}")


def gather_weekday_means(
    spark: SparkSession, count_log: DataFrame, coverage_log: DataFrame, out_dir: str
) -> DataFrame:
    """Stage two: merge the logs and divide counts by observed days.

    Reports the total trip count (the sum of the coverage lines' trip counts),
    writes it to ``out_dir/total_trips``, overwrites both direction profiles
    and returns the means. A weekday with counts but no observed days fails.
    """
    total = logs.covered_trips(logs.coverage_log_entries(coverage_log))
    total.write.mode("overwrite").parquet(f"{out_dir}/total_trips")
    log.info("total trips analysed: %s", spark.read.parquet(f"{out_dir}/total_trips").first()[0])
    means = means_from_logs(count_log, coverage_log)
    means.write.mode("overwrite").parquet(f"{out_dir}/means")
    stored = spark.read.parquet(f"{out_dir}/means")
    write_direction_profiles(stored, out_dir)
    return stored


def combine_stored_profiles(profile_docs: DataFrame, out_dir: str) -> DataFrame:
    """Stage three: mean departures plus mean arrivals from the newest stored
    document of each direction; overwrites the total usage profile."""
    entries = logs.profile_doc_entries(logs.latest_documents(profile_docs), logs.PROFILE_ORDER)
    combined = entries.groupBy("station_id", "weekday").agg(
        F.sum(F.when(F.col("direction") == "departures", F.col("mean_trips"))).alias("mean_departures"),
        F.sum(F.when(F.col("direction") == "arrivals", F.col("mean_trips"))).alias("mean_arrivals"),
    )
    total = combined.withColumn(
        "mean_total",
        F.when(F.col("mean_departures").isNull(), F.col("mean_arrivals"))
        .when(F.col("mean_arrivals").isNull(), F.col("mean_departures"))
        .otherwise(F.col("mean_departures") + F.col("mean_arrivals")),
    )
    total.write.mode("overwrite").parquet(f"{out_dir}/mean_total_usage")
    return total.sparkSession.read.parquet(f"{out_dir}/mean_total_usage")


def profile_with_total(summary: DataFrame) -> DataFrame:
    """Station weekday profile of a summary plus the total trip count on every
    row (a window over the profile, which is bounded by the network size)."""
    profile = profiles.station_weekday_profile(
        summary, counts.weekday_divisors(counts.observed_days_by_batch(summary))
    )
    return profile.withColumn("total_trips", F.sum("departures").over(Window.partitionBy()).cast("long"))


def raw_files_weekday_profile(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The whole batch job on raw files: trip files to the weekday profile.

    Writes the departures, arrivals and total profiles under ``out_dir`` and
    returns the profile with ``total_trips``.
    """
    return profile_of_trips(spark, raw_lines.trips_from_lines(lines), out_dir)


def profile_of_trips(spark: SparkSession, typed_trips: DataFrame, out_dir: str) -> DataFrame:
    """The weekday profile of typed trips, written as whole and as one table for each mean."""
    summary = write_summary(trips.daily_station_summary(typed_trips), f"{out_dir}/summary")
    profile = profile_with_total(summary)
    profile.write.mode("overwrite").parquet(f"{out_dir}/profile")
    stored = spark.read.parquet(f"{out_dir}/profile")
    for name, column in (
        ("mean_departures", "mean_departures"),
        ("mean_arrivals", "mean_arrivals"),
        ("mean_total_usage", "mean_total"),
    ):
        stored.select("station_id", "weekday", F.col(column).alias("mean_trips")).write.mode("overwrite").parquet(
            f"{out_dir}/{name}"
        )
    return stored


def landing_folder_profile(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The whole batch job on a folder of JSON Lines files.

    The text is read and parsed once, into ``out_dir/lines``. Writes the profiles as
    :func:`raw_files_weekday_profile` does and the rejected lines, with file name, line number
    and reason, to ``out_dir/quarantine``."""
    scanned = raw_lines.scan_landing_folder(spark, folder)
    typed_trips = store_parsed_lines(scanned, out_dir, ["_path", "_split", "_pos"])
    stored = spark.read.parquet(f"{out_dir}/lines")
    rejected = raw_lines.number_lines(stored.where("rejected = true"), stored)
    rejected.select("file_name", "line_no", "value", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return profile_of_trips(spark, raw_lines.as_batch_trips(typed_trips), out_dir)


def refresh_means_with_new_files(
    spark: SparkSession, new_lines: DataFrame, log_dir: str, run_dir: str
) -> DataFrame:
    """Add new raw trip files to the stored logs, then recompute the means over
    old and new batches alike (the same whether batches come one at a time or
    together, since counts and days are plain sums)."""
    ingest_trip_files(spark, new_lines, log_dir, run_dir)
    return gather_weekday_means(
        spark,
        logs.read_count_log(spark, f"{log_dir}/count_logs"),
        logs.read_coverage_log(spark, f"{log_dir}/coverage_log"),
        f"{run_dir}/profiles",
    )
