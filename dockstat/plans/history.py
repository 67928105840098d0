"""Profile history: the station weekday profile after each file is added.

Files (current deliveries) are numbered 1..n in landing order. The profile
after step ``k`` covers files 1..k. Rather than recomputing n profiles, each
file contributes its own movements and observed days once, and running sums
over the steps give every prefix: a window per station weekday ordered by step
(its size is the number of files, not of trips) for the counts, and a window
per weekday over the tiny per-step day table for the divisors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def landing_steps(current_files: DataFrame) -> DataFrame:
    """``file_name, step`` of the current deliveries in landing order."""
    order = Window.orderBy("landed_at", "delivery_id")
    return current_files.select("file_name", F.row_number().over(order).cast("int").alias("step"))


def running_profile_by_batch(summary: DataFrame, current_files: DataFrame) -> DataFrame:
    """One row per step and station weekday seen so far: days and mean total."""
    steps = landing_steps(current_files)
    n_steps = steps.agg(F.max("step")).first()[0] or 0
    per_file = (
        summary.join(F.broadcast(steps), summary.batch_id == steps.file_name)
        .groupBy("step", "station_id", "weekday")
        .agg(F.sum("departures").alias("_dep"), F.sum("arrivals").alias("_arr"))
    )
    first_seen = per_file.groupBy("station_id", "weekday").agg(F.min("step").alias("_first"))
    dense = first_seen.select(
        "station_id", "weekday", F.explode(F.sequence(F.col("_first"), F.lit(n_steps))).alias("step")
    )
    key = ["station_id", "weekday"]
    running = Window.partitionBy(*key).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    contributions = per_file.select(
        F.col("station_id").alias("_s"), F.col("weekday").alias("_w"), F.col("step").alias("_k"), "_dep", "_arr"
    )
    matches = (
        F.col("station_id").eqNullSafe(F.col("_s")) & (F.col("weekday") == F.col("_w")) & (F.col("step") == F.col("_k"))
    )
    filled = dense.join(contributions, matches, "left").select(
        *key,
        "step",
        F.sum(F.coalesce("_dep", F.lit(0))).over(running).alias("departures"),
        F.sum(F.coalesce("_arr", F.lit(0))).over(running).alias("arrivals"),
    )
    day_rows = (
        summary.where(F.col("departures") + F.col("arrivals") > 0)
        .select("batch_id", "trip_date", "weekday")
        .distinct()
        .join(F.broadcast(steps), F.col("batch_id") == steps.file_name)
        .groupBy("step", "weekday")
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    day_running = Window.partitionBy("weekday").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    step_grid = steps.select("step", "file_name", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"))
    divisors = step_grid.join(day_rows, ["step", "weekday"], "left").select(
        "step", "file_name", "weekday", F.sum(F.coalesce("_days", F.lit(0))).over(day_running).alias("days")
    )
    joined = filled.join(F.broadcast(divisors), ["step", "weekday"])
    return joined.select(
        "step",
        "file_name",
        "station_id",
        "weekday",
        F.col("days").cast("long").alias("days"),
        (F.col("departures") / F.col("days") + F.col("arrivals") / F.col("days")).alias("mean_total"),
    )
