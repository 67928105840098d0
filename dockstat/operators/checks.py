"""Consistency checks and data-quality reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.functions import start_form, start_text_from_field, trip_date_from_text


def direction_balance_check(routes: DataFrame) -> DataFrame:
    """Per weekday: trips, merged departures and merged arrivals, which must agree.

    ``routes`` has the trips per weekday, origin and destination; each direction is
    merged over its own stations first, as in the profile."""

    def merged(station: str, name: str) -> DataFrame:
        by_station = routes.groupBy("weekday", station).agg(F.sum("trips").alias("_n"))
        return by_station.groupBy("weekday").agg(F.sum("_n").cast("long").alias(name))

    per_day = routes.groupBy("weekday").agg(F.sum("trips").cast("long").alias("trips"))
    joined = per_day.join(merged("origin_id", "departures"), "weekday", "left").join(
        merged("destination_id", "arrivals"), "weekday", "left"
    )
    balanced = F.coalesce(
        (F.col("trips") == F.col("departures")) & (F.col("trips") == F.col("arrivals")), F.lit(False)
    )
    return joined.select("weekday", "trips", "departures", "arrivals", balanced.alias("balanced"))


def log_consistency_check(count_entries: DataFrame, coverage_entries: DataFrame, count_lines: DataFrame, coverage_lines: DataFrame) -> DataFrame:
    """Per stored run (``line_no``): departures and arrivals logged, trips
    covered, and whether all three are present and equal."""
    sums = count_entries.groupBy("line_no").agg(
        F.sum(F.when(F.col("direction") == "departures", F.col("trips"))).alias("_dep"),
        F.sum(F.when(F.col("direction") == "arrivals", F.col("trips"))).alias("_arr"),
    )
    present = count_lines.groupBy("line_no").agg(
        F.max((F.col("direction") == "departures").cast("int")).alias("_has_dep"),
        F.max((F.col("direction") == "arrivals").cast("int")).alias("_has_arr"),
    )
    covered = coverage_entries.where(F.col("key") == "viajes totales").groupBy("line_no").agg(
        F.sum("value").alias("covered_trips")
    )
    numbers = count_lines.select("line_no").union(coverage_lines.select("line_no")).distinct()
    runs = numbers.join(present, "line_no", "left").join(sums, "line_no", "left").join(covered, "line_no", "left")
    departures = F.when(F.col("_has_dep") == 1, F.coalesce(F.col("_dep"), F.lit(0))).cast("long")
    arrivals = F.when(F.col("_has_arr") == 1, F.coalesce(F.col("_arr"), F.lit(0))).cast("long")
    staged = runs.select(
        "line_no",
        departures.alias("departures"),
        arrivals.alias("arrivals"),
        F.col("covered_trips").cast("long").alias("covered_trips"),
    )
    consistent = F.coalesce(
        (F.col("departures") == F.col("arrivals")) & (F.col("arrivals") == F.col("covered_trips")),
        F.lit(False),
    )
    return staged.withColumn("consistent", consistent)


def unknown_station_trips(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips but missing from the registry."""
    moved = summary.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"),
    )
    return moved.join(stations.select("station_id"), "station_id", "left_anti")


def stations_without_trips(profile: DataFrame, stations: DataFrame) -> DataFrame:
    """Registry stations and weekdays that the profile has no row for."""
    every_day = stations.select(
        "station_id",
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday"),
        F.col("retired_on").isNotNull().alias("retired"),
    )
    return every_day.join(profile.select("station_id", "weekday"), ["station_id", "weekday"], "left_anti")


def start_text_quality(current_records: DataFrame) -> DataFrame:
    """Rows per start-field shape and whether the row yields a valid date."""
    raw = F.col("unplug_hourTime")
    return (
        current_records.select(
            start_form(raw).alias("start_form"),
            trip_date_from_text(start_text_from_field(raw)).isNotNull().alias("valid"),
        )
        .groupBy("start_form", "valid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
