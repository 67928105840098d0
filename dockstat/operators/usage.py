"""Usage of single docks and routes, and how long trips take."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.operators import counts
from dockstat.operators.trips import LONGEST_TRIP_SECS


def dock_balance_by_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and the share of the station's use for each dock.

    ``trips`` carry ``unplug_dock`` and ``plug_dock``. Docks that a station should have but
    nobody used are listed with zeros, as they may be broken. The share is null at a station
    without any use."""
    ends = F.array(
        F.struct(F.col("origin_id").alias("station_id"), F.col("unplug_dock").alias("dock"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("destination_id").alias("station_id"), F.col("plug_dock").alias("dock"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    built = stations.where("docks >= 1").select(
        "station_id", F.explode(F.sequence(F.lit(1), "docks")).alias("dock"), F.lit(0).alias("dep"), F.lit(0).alias("arr")
    )
    docks = (
        trips.select(F.inline(ends))
        .union(built)
        .where("station_id IS NOT NULL AND dock IS NOT NULL")
        .groupBy("station_id", "dock")
        .agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))
    )
    used = F.col("departures") + F.col("arrivals")
    of_station = F.sum(used).over(Window.partitionBy("station_id"))
    return docks.withColumn("share", F.when(of_station > 0, used / of_station))


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per batch, date, origin and destination."""
    return trips.groupBy("batch_id", "trip_date", "weekday", "origin_id", "destination_id").agg(F.count(F.lit(1)).alias("trips"))


def route_weekday_profile(routes: DataFrame, divisors: DataFrame) -> DataFrame:
    """Typical trips from each station to each other on each weekday, from ``route_counts``."""
    merged = routes.groupBy("origin_id", "destination_id", "weekday").agg(F.sum("trips").alias("trips"))
    return counts.attach_divisors(merged, divisors).select(
        "origin_id", "destination_id", "weekday", "trips", (F.col("trips") / F.col("days")).alias("mean_trips")
    )


def trip_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of ``travel_secs`` per origin and weekday.

    Negative durations and those of over a day are left out and counted, as are missing ones.
    Trips are first counted per duration, so that an origin has at most one row for each
    second of a day, however many trips start there."""
    valid = F.col("travel_secs").between(0, LONGEST_TRIP_SECS)
    counted = trips.groupBy(
        F.col("origin_id").alias("station_id"), "weekday", F.when(valid, F.col("travel_secs")).alias("secs"), F.isnull("travel_secs").alias("absent")
    ).agg(F.count(F.lit(1)).alias("trips"))
    with_duration = F.when(F.col("secs").isNotNull(), F.col("trips")).otherwise(0)
    group = Window.partitionBy("station_id", "weekday")
    counted = counted.withColumn("up_to", F.sum(with_duration).over(group.orderBy("secs"))).withColumn("total", F.sum(with_duration).over(group))
    return counted.groupBy("station_id", "weekday").agg(
        F.sum(with_duration).alias("durations"),
        F.sum(F.when(F.col("secs").isNull() & ~F.col("absent"), F.col("trips")).otherwise(0)).alias("excluded"),
        F.sum(F.when(F.col("absent"), F.col("trips")).otherwise(0)).alias("missing"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("secs"))).alias("median_secs"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col("secs"))).alias("p90_secs"),
    )
