"""Daily departures forecast from each station's weekdays and the season of the whole network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.functions import weekday_of

TEST_DATES = 28
_YEAR = 364  # whole weeks, so that a date meets its own weekday
_NEARBY = 28


def season(totals: DataFrame) -> DataFrame:
    """``trip_date, season``: how busy the network is around each date, as a share of its usual day.

    ``totals`` has the trips of each date. A day's trips are divided by the mean of its weekday.
    A date's season is the mean of that over the days within four weeks of it in the same, the
    last and the next year. The rows are bounded by the calendar."""
    usual = totals.groupBy("weekday").agg(F.avg("trips").alias("usual"))
    level = totals.join(F.broadcast(usual), "weekday").withColumn("level", F.col("trips") / F.col("usual"))
    shifts = F.array(*(F.lit(year) for year in (-_YEAR, 0, _YEAR)))
    near = level.select("level", "trip_date", F.explode(shifts).alias("year")).select(
        "level", F.explode(F.sequence(F.date_add("trip_date", F.col("year") - _NEARBY), F.date_add("trip_date", F.col("year") + _NEARBY))).alias("trip_date")
    )
    return near.groupBy("trip_date").agg(F.avg("level").alias("season"))


def station_departure_forecast(summary: DataFrame) -> DataFrame:
    """Forecast and actual departures of each station on the last 28 dates with trips.

    ``summary`` is a stored daily summary; the forecast sees only the dates before those. It is
    the station's median count on the date's weekday, days without a departure included, with
    every count taken relative to the season of its date and the result put into the season of
    the date asked. The median, not the mean, has the least absolute error. No rows if there
    are 28 dates or fewer."""
    daily = summary.groupBy("trip_date", "weekday", "station_id").agg(F.sum("departures").cast("long").alias("departures"))
    totals = daily.groupBy("trip_date", "weekday").agg(F.sum("departures").alias("trips"))
    asked = [row.trip_date for row in totals.select("trip_date").orderBy(F.desc("trip_date")).limit(TEST_DATES).collect()]
    first = F.lit(min(asked, default=None)).cast("date")
    past = totals.where(F.col("trip_date") < first)
    seasons = season(past)

    known = daily.where((F.col("trip_date") < first) & F.col("station_id").isNotNull() & (F.col("departures") > 0))
    relative = known.join(seasons, "trip_date").groupBy("station_id", "weekday").agg(F.sort_array(F.collect_list(F.col("departures") / F.col("season"))).alias("counts"))
    days = past.groupBy("weekday").agg(F.count(F.lit(1)).alias("days"))
    idle = F.col("days") - F.size("counts")

    def ranked(place):
        return F.when(place < idle, 0.0).otherwise(F.get("counts", (place - idle).cast("int")))

    middle = (ranked(F.floor((F.col("days") - 1) / 2)) + ranked(F.floor(F.col("days") / 2))) / 2
    typical = relative.join(F.broadcast(days), "weekday").select("station_id", "weekday", middle.alias("typical"))

    dates = F.array(*(F.lit(date) for date in asked)).cast("array<date>")
    wanted = known.select("station_id").distinct().select("station_id", F.explode(dates).alias("trip_date")).withColumn("weekday", weekday_of(F.col("trip_date")))
    actual = daily.where(F.col("trip_date") >= first).select("station_id", "trip_date", F.col("departures").alias("actual"))
    joined = wanted.join(typical, ["station_id", "weekday"], "left").join(F.broadcast(seasons), "trip_date", "left").join(actual, ["station_id", "trip_date"], "left")
    forecast = F.coalesce("typical", F.lit(0.0)) * F.coalesce("season", F.lit(1.0))
    return joined.select("trip_date", "station_id", F.coalesce("actual", F.lit(0).cast("long")).alias("actual"), forecast.alias("forecast"))
