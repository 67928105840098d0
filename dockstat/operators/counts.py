"""Counts per batch, their merge over batches, and the weekday divisors.

Per-batch counts are what one serial per-file run would log; merged counts sum
them over batches (the final step of a partial + final aggregation). The
divisor of weekday ``w`` is the number of observed days: the distinct dates of
weekday ``w`` within each batch, summed over batches, so a date spread over two
batches counts twice. The distinct-dates option counts it once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTIONS = ("departures", "arrivals")


def counts_by_batch(summary: DataFrame, direction: str) -> DataFrame:
    """``batch_id, weekday, station_id, trips`` for one direction, from the
    daily summary; keys without a movement in that direction have no row."""
    return (
        summary.where(F.col(direction) > 0)
        .groupBy("batch_id", "weekday", "station_id")
        .agg(F.sum(direction).alias("trips"))
    )


def departure_counts_by_batch(trips: DataFrame) -> DataFrame:
    """Trips per batch, start weekday and origin station."""
    return trips.groupBy("batch_id", "weekday", F.col("origin_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def arrival_counts_by_batch(trips: DataFrame) -> DataFrame:
    """Trips per batch, start weekday and destination station."""
    return trips.groupBy("batch_id", "weekday", F.col("destination_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_by_route(trips: DataFrame) -> DataFrame:
    """Trips per start weekday, origin and destination."""
    return trips.groupBy("weekday", "origin_id", "destination_id").agg(F.count(F.lit(1)).alias("trips"))


def merge_counts(batch_counts: DataFrame) -> DataFrame:
    """Sum per-batch counts over all batches: ``weekday, station_id, trips``."""
    return batch_counts.groupBy("weekday", "station_id").agg(F.sum("trips").cast("long").alias("trips"))


def merged_from_summary(summary: DataFrame, direction: str) -> DataFrame:
    """``weekday, station_id, trips`` of one direction summed over all batches."""
    return (
        summary.where(F.col(direction) > 0)
        .groupBy("weekday", "station_id")
        .agg(F.sum(direction).cast("long").alias("trips"))
    )


def observed_dates_by_batch(dated: DataFrame) -> DataFrame:
    """Distinct ``batch_id, trip_date, weekday`` of trips, or of a daily summary.

    On a summary the dates are those of rows with a movement.
    """
    if "departures" in dated.columns:
        dated = dated.where(F.col("departures") + F.col("arrivals") > 0)
    return dated.select("batch_id", "trip_date", "weekday").distinct()


def observed_days_by_batch(dated: DataFrame) -> DataFrame:
    """Distinct dates per batch and weekday, exact."""
    return (
        observed_dates_by_batch(dated)
        .groupBy("batch_id", "weekday")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def weekday_divisors(batch_days: DataFrame) -> DataFrame:
    """Observed days per weekday, summed over batches (at most seven rows)."""
    return batch_days.groupBy("weekday").agg(F.sum("days").cast("long").alias("days"))


def weekday_divisors_distinct_dates(dated: DataFrame) -> DataFrame:
    """Distinct dates per weekday over all batches (at most seven rows)."""
    if "departures" in dated.columns:
        dated = dated.where(F.col("departures") + F.col("arrivals") > 0)
    return (
        dated.select("trip_date", "weekday")
        .distinct()
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def batch_trip_counts(dated_records: DataFrame) -> DataFrame:
    """Trips of every batch with a current row, 0 when none has a valid date."""
    return dated_records.groupBy(F.col("file_name").alias("batch_id")).agg(
        F.count("trip_date").alias("trips")
    )


def total_trips(trips: DataFrame) -> DataFrame:
    """One row: the number of trips, 0 when there are none."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def attach_divisors(counts: DataFrame, divisors: DataFrame) -> DataFrame:
    """Add each count row's weekday divisor as ``days``.

    The divisor table has at most seven rows, one per weekday, so broadcasting
    it is bounded whatever the data size. A weekday with counts but no divisor
    (or a zero one) fails the job instead of producing a null or infinite mean.
    """
    # A null-safe key (weekday is never null) keeps Catalyst from inferring an
    # IS NOT NULL filter into the divisor branch only, so both branches stay
    # identical below the summary and share its exchange.
    right = divisors.select(F.col("weekday").alias("_weekday"), "days")
    joined = counts.join(F.broadcast(right), counts["weekday"].eqNullSafe(right["_weekday"]), "left").drop(
        "_weekday"
    )
    checked = F.when(
        F.col("days").isNull() | (F.col("days") <= 0),
        F.raise_error(F.concat(F.lit("no observed days for weekday "), F.col("weekday").cast("string"))),
    ).otherwise(F.col("days"))
    return joined.withColumn("days", checked.cast("long"))


def counts_with_divisors(departures: DataFrame, arrivals: DataFrame, divisors: DataFrame) -> DataFrame:
    """Merged counts of both directions, each with its weekday's divisor."""
    both = departures.select(F.lit("departures").alias("direction"), "*").unionByName(
        arrivals.select(F.lit("arrivals").alias("direction"), "*")
    )
    return attach_divisors(both, divisors).select("direction", "weekday", "station_id", "trips", "days")


def batch_date_overlaps(dated: DataFrame) -> DataFrame:
    """Dates whose trips sit in two or more batches, with their trip count.

    ``dated`` may be trips (one per row) or a daily summary (``departures``
    counts the trips)."""
    trips = F.sum("departures") if "departures" in dated.columns else F.count(F.lit(1))
    per_batch = dated.groupBy("trip_date", "weekday", "batch_id").agg(trips.alias("_trips"))
    return (
        per_batch.groupBy("trip_date", "weekday")
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("_trips").cast("long").alias("trips"))
        .where(F.col("batches") >= 2)
    )


def week_tables(summary: DataFrame, keys: list) -> DataFrame:
    """Departures, arrivals and total per ``keys`` + station from the summary."""
    return (
        summary.groupBy(*keys, "station_id")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .withColumn("departures", F.col("departures").cast("long"))
        .withColumn("arrivals", F.col("arrivals").cast("long"))
        .withColumn("total", F.col("departures") + F.col("arrivals"))
    )


def weekly_station_tables(summary: DataFrame, first_date: str) -> DataFrame:
    """Week tables for the seven days from ``first_date``."""
    start = F.to_date(F.lit(first_date))
    in_week = summary.where((F.col("trip_date") >= start) & (F.col("trip_date") < F.date_add(start, 7)))
    return week_tables(in_week, ["weekday"]).select("weekday", "station_id", "departures", "arrivals", "total")


def all_week_station_tables(summary: DataFrame) -> DataFrame:
    """Week tables of every calendar week (weeks start on Monday)."""
    weeks = summary.withColumn("week_start", F.date_sub("trip_date", F.col("weekday")))
    return week_tables(weeks, ["week_start", "weekday"]).select(
        "week_start", "weekday", "station_id", "departures", "arrivals", "total"
    )
