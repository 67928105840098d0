"""Count logs, coverage logs and stored mean profiles.

Layouts (the interchange formats of the per-file runs):

* count log line: a JSON array of ``[weekday, station, count]`` integer triples
  for one batch and direction;
* coverage line: a JSON object mapping ``"0"`` .. ``"6"`` to the batch's
  distinct dates of that weekday, plus ``"viajes totales"`` (its trip count);
* profile document: one JSON array of ``[station, weekday, mean]`` triples.

Logs are stored as Parquet tables of lines (``direction, line_no, value`` and
``line_no, value``), appended to run by run; the same ``line_no`` ties the
three lines of one run together.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockstat import schemas
from dockstat.operators.counts import counts_by_batch

TRIP_COUNT_KEY = "viajes totales"
PROFILE_ORDER = ("station_id", "weekday", "mean_trips")


def count_log_entries(count_logs: DataFrame) -> DataFrame:
    """One row per ``[weekday, station, count]`` element of every line, unmerged."""
    triples = count_logs.select(
        "direction", "line_no", F.explode(F.from_json("value", "array<array<bigint>>")).alias("_t")
    )
    return triples.select(
        "direction",
        "line_no",
        F.get("_t", 0).cast("int").alias("weekday"),
        F.get("_t", 1).alias("station_id"),
        F.get("_t", 2).alias("trips"),
    )


def coverage_log_entries(coverage_log: DataFrame) -> DataFrame:
    """One row per key of every coverage line: ``line_no, key, value``."""
    return coverage_log.select(
        "line_no", F.explode(F.from_json("value", "map<string,bigint>")).alias("key", "value")
    )


def coverage_days(coverage_entries: DataFrame) -> DataFrame:
    """Observed days per weekday summed over all coverage lines (absent = 0)."""
    return (
        coverage_entries.where(F.col("key").isin(*[str(d) for d in range(7)]))
        .groupBy(F.col("key").cast("int").alias("weekday"))
        .agg(F.sum("value").cast("long").alias("days"))
    )


def covered_trips(coverage_entries: DataFrame) -> DataFrame:
    """One row: the sum of the trip counts of all coverage lines (0 if none)."""
    return coverage_entries.where(F.col("key") == TRIP_COUNT_KEY).agg(
        F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("trips")
    )


def profile_doc_entries(profile_docs: DataFrame, order=PROFILE_ORDER) -> DataFrame:
    """One row per triple of every stored profile document.

    ``order`` names the three elements of a triple; meaning comes from it,
    never from the values. Elements are read as their JSON text, so integers
    and doubles cast back exactly.
    """
    triples = profile_docs.select(
        "direction", "written_at", F.explode(F.from_json("value", "array<array<string>>")).alias("_t")
    )
    position = {name: i for i, name in enumerate(order)}
    return triples.select(
        "direction",
        "written_at",
        F.get("_t", position["station_id"]).cast("long").alias("station_id"),
        F.get("_t", position["weekday"]).cast("int").alias("weekday"),
        F.get("_t", position["mean_trips"]).cast("double").alias("mean_trips"),
    )


def latest_documents(profile_docs: DataFrame, rank: int = 1) -> DataFrame:
    """Per direction, the document with the ``rank``-th latest ``written_at``."""
    order = Window.partitionBy("direction").orderBy(F.col("written_at").desc())
    return (
        profile_docs.select("direction", "written_at", F.dense_rank().over(order).alias("_rank"), "value")
        .where(F.col("_rank") == rank)
        .drop("_rank")
    )


def count_log_lines(batch_counts: DataFrame, direction: str) -> DataFrame:
    """One line per batch: its ``[weekday, station, count]`` triples as one JSON array."""
    triple = F.array(F.col("weekday").cast("long"), F.col("station_id").cast("long"), F.col("trips").cast("long"))
    return batch_counts.groupBy("batch_id").agg(
        F.lit(direction).alias("direction"), F.to_json(F.collect_list(triple)).alias("line")
    )


def append_count_lines(summary: DataFrame, log_dir: str) -> DataFrame:
    """Append a summary's lines to the log of each direction and return both logs' lines."""
    paths = []
    for direction in ("departures", "arrivals"):
        paths.append(f"{log_dir}/{direction}_log")
        count_log_lines(counts_by_batch(summary, direction), direction).write.mode("append").parquet(paths[-1])
    return summary.sparkSession.read.parquet(*paths)


def coverage_log_lines(batch_days: DataFrame, batch_trips: DataFrame) -> DataFrame:
    """One JSON object per batch: days per observed weekday and its trip count."""
    days = batch_days.groupBy("batch_id").agg(
        F.collect_list(F.struct(F.col("weekday").cast("string").alias("key"), F.col("days").cast("long").alias("value"))).alias("_days")
    )
    trips = batch_trips.select(
        "batch_id", F.struct(F.lit(TRIP_COUNT_KEY).alias("key"), F.col("trips").cast("long").alias("value")).alias("_total")
    )
    joined = trips.join(days, "batch_id", "left")
    entries = F.concat(F.coalesce(F.col("_days"), F.array().cast("array<struct<key:string,value:bigint>>")), F.array("_total"))
    return joined.select("batch_id", F.to_json(F.map_from_entries(entries)).alias("line"))


def profile_document(profile: DataFrame) -> DataFrame:
    """One row holding the whole profile as a JSON array of
    ``[station, weekday, mean]`` triples; integers stay integers because each
    element is written through a variant."""
    triple = F.array(
        F.col("station_id").cast("variant"),
        F.col("weekday").cast("variant"),
        F.col("mean_trips").cast("variant"),
    )
    return profile.agg(F.to_json(F.collect_list(triple)).alias("document"))


# Stored logs ------------------------------------------------------------------


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_count_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored count log; empty when nothing was appended yet."""
    return _read_or_empty(spark, path, schemas.COUNT_LOGS)


def read_coverage_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored coverage log; empty when nothing was appended yet."""
    return _read_or_empty(spark, path, schemas.COVERAGE_LOG)


def next_line_numbers(spark: SparkSession, count_path: str, coverage_path: str, batches: DataFrame) -> DataFrame:
    """``batch_id, line_no`` for new batches: numbered after every line already
    in either log, in batch-name order. The numbering window holds one row per
    new batch file."""
    used = read_count_log(spark, count_path).select("line_no").unionByName(
        read_coverage_log(spark, coverage_path).select("line_no")
    )
    start = used.agg(F.coalesce(F.max("line_no") + 1, F.lit(0))).first()[0]
    order = Window.orderBy("batch_id")
    return (
        batches.select("batch_id")
        .distinct()
        .select("batch_id", (F.lit(start) + F.row_number().over(order) - 1).cast("long").alias("line_no"))
    )


def append_logs(
    spark: SparkSession,
    count_path: str,
    coverage_path: str,
    departure_lines: DataFrame,
    arrival_lines: DataFrame,
    coverage_lines: DataFrame,
    staging_path: str,
) -> DataFrame:
    """Append one departures, one arrivals and one coverage line per batch.

    The new line numbers are written to ``staging_path`` before any log is
    touched, so all three appends of the run share them even though each
    append changes what the logs hold. Returns ``batch_id, line_no``.
    """
    next_line_numbers(spark, count_path, coverage_path, coverage_lines).write.mode("overwrite").parquet(
        staging_path
    )
    numbers = spark.read.parquet(staging_path)
    for lines in (departure_lines, arrival_lines):
        lines.join(numbers, "batch_id").select(
            "direction", "line_no", F.col("line").alias("value")
        ).write.mode("append").parquet(count_path)
    coverage_lines.join(numbers, "batch_id").select("line_no", F.col("line").alias("value")).write.mode(
        "append"
    ).parquet(coverage_path)
    return numbers


def seed_log(df: DataFrame, path: str) -> None:
    """Write an initial log table (e.g. a copy of delivered log lines)."""
    df.write.mode("overwrite").parquet(path)
