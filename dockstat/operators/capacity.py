"""What stations need to cope with their trips: bikes and free docks, and docks over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstat.operators import counts
from dockstat.operators.trips import date_of, timed_movements


def daily_station_stock_needs(timed: DataFrame) -> DataFrame:
    """How many bikes and free docks each station needs at midnight to last the day.

    ``timed`` are trips from :func:`dockstat.operators.trips.timed_trips`. A station's balance
    starts every date at 0, falls with each departure and rises with each arrival, those of one
    second together. What it falls below 0 at its lowest are ``bikes_needed``, what it rises
    above 0 at its highest ``docks_needed``. Movements are first summed per second, so that a
    station's day has at most 86,400 rows to put in order, however many trips it sees."""
    seconds = timed_movements(timed).groupBy("station_id", "moment").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    dated = seconds.withColumn("movement_date", date_of(F.col("moment")))
    so_far = Window.partitionBy("station_id", "movement_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(so_far)
    return (
        dated.withColumn("balance", balance)
        .groupBy("station_id", "movement_date")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            F.greatest(F.lit(0), -F.min("balance")).alias("bikes_needed"),
            F.greatest(F.lit(0), F.max("balance")).alias("docks_needed"),
        )
    )


def docks_by_date(dock_history: DataFrame, last_date) -> DataFrame:
    """``station_id, trip_date, docks`` for each date up to ``last_date`` that a station is known
    to have docks. A row of the history holds until the station's next one; a missing or zero
    size gives no dates. The rows are bounded by stations and days, whatever the trips."""
    following = Window.partitionBy("station_id").orderBy("valid_from")
    sizes = dock_history.dropDuplicates(["station_id", "valid_from"]).withColumn("until", F.date_sub(F.lead("valid_from").over(following), 1))
    held = sizes.withColumn("until", F.least(F.coalesce("until", F.lit(last_date)), F.lit(last_date))).where("docks >= 1 AND valid_from <= until")
    return held.select("station_id", F.explode(F.sequence("valid_from", "until")).alias("trip_date"), "docks")


def usage_per_dock(summary: DataFrame, dock_history: DataFrame) -> DataFrame:
    """Movements per dock and day of each station and weekday, by the docks it had on each date.

    ``summary`` is a stored daily summary. A date on which a station has no known docks counts
    neither as a day nor with its movements; one without a movement counts as a day, and one
    that lies in two batches as two."""
    dates = counts.observed_dates_by_batch(summary).groupBy("trip_date", "weekday").agg(F.count(F.lit(1)).alias("batches"))
    last_date = dates.agg(F.max("trip_date")).first()[0]
    docks = docks_by_date(dock_history, last_date)
    days = docks.join(dates, "trip_date").groupBy("station_id", "weekday").agg(F.sum(F.col("docks").cast("long") * F.col("batches")).alias("dock_days"))
    used = (
        summary.join(docks.select("station_id", "trip_date"), ["station_id", "trip_date"])
        .groupBy("station_id", "weekday")
        .agg(F.sum(F.col("departures") + F.col("arrivals")).alias("movements"))
        .where("movements > 0")
    )
    return used.join(days, ["station_id", "weekday"]).select(
        "station_id", "weekday", "dock_days", "movements", (F.col("movements") / F.col("dock_days")).alias("usage_per_dock")
    )
