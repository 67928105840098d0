"""From trip rows to typed trips, movement events and the daily summary.

The daily summary -- departures and arrivals per batch, date and station -- is
the compact state of the pipeline: its size is batches x dates x stations,
whatever the number of trips, and every count, divisor and week table derives
from it. It is built with a map-side partial aggregate, so even a station that
takes a third of all trips leaves each task as one row per batch and date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstat.functions import calendar_day, start_text_from_field, trip_date_from_text, weekday_of

LONGEST_TRIP_SECS = 86_400
_TIME_OF_DAY = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def trip_start_dates(current_records: DataFrame) -> DataFrame:
    """Each current row's start text, calendar date, weekday and day label."""
    with_text = current_records.select(
        "record_id",
        "delivery_id",
        "file_name",
        start_text_from_field(F.col("unplug_hourTime")).alias("start_text"),
    )
    dated = with_text.withColumn("trip_date", trip_date_from_text(F.col("start_text")))
    return dated.select(
        "record_id",
        "delivery_id",
        "file_name",
        "start_text",
        "trip_date",
        weekday_of(F.col("trip_date")).alias("weekday"),
        calendar_day(F.col("trip_date")).alias("calendar_day"),
    )


def trips_from_records(current_records: DataFrame, by: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Typed trips of current rows: ``batch_id, trip_date, weekday, origin_id,
    destination_id`` and the columns ``by``. Rows without a valid start date are dropped, or, with
    ``strict=True``, fail the job.

    The date is derived inside a one-element ``inline``: Catalyst cannot push
    the ``trip_date IS NOT NULL`` filter below a generator's own output, so the
    start-date expression is evaluated once per row instead of being copied
    into the filter as well.
    """
    trip_date = trip_date_from_text(start_text_from_field(F.col("unplug_hourTime")))
    if strict:
        trip_date = F.coalesce(trip_date, F.raise_error(F.lit("trip row without a valid start date")))
    row = F.struct(
        F.col("file_name").alias("batch_id"),
        trip_date.alias("trip_date"),
        F.col("idunplug_station").alias("origin_id"),
        F.col("idplug_station").alias("destination_id"),
        *by,
    )
    dated = current_records.select(F.inline(F.array(row)))
    return dated.where(F.col("trip_date").isNotNull()).select(
        "batch_id", "trip_date", weekday_of(F.col("trip_date")).alias("weekday"), "origin_id", "destination_id", *by
    )


def timed_trips(current_records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips with the seconds of their start and end: ``trip_date, origin_id, destination_id,
    start_at, end_at`` and the columns ``by``.

    The time of day stands in the start text behind the date (hour, minute and second at
    characters 12, 15 and 18; no second in a text under 18 characters). Seconds count from
    1970 on the clock the rider saw, without time zones. Trips without a real time of day, or
    with a duration that is missing, negative or over a day, are left out.
    """
    row = F.struct(
        start_text_from_field(F.col("unplug_hourTime")).alias("_text"),
        F.col("idunplug_station").alias("origin_id"),
        F.col("idplug_station").alias("destination_id"),
        F.col("travel_secs").alias("_secs"),
        *by,
    )
    texts = current_records.where(F.col("travel_secs").between(0, LONGEST_TRIP_SECS)).select(F.inline(F.array(row)))
    time = F.concat_ws(":", F.substring("_text", 12, 2), F.substring("_text", 15, 2), F.when(F.length("_text") < 18, "00").otherwise(F.substring("_text", 18, 2)))
    clock = F.struct(trip_date_from_text(F.col("_text")).alias("trip_date"), F.regexp_extract(time, _TIME_OF_DAY, 0).alias("_time"))
    dated = texts.select("origin_id", "destination_id", "_secs", *by, F.inline(F.array(clock)))
    hour, minute, second = (F.substring("_time", at, 2).cast("long") for at in (1, 4, 7))
    start = F.unix_date("trip_date").cast("long") * 86_400 + hour * 3600 + minute * 60 + second
    return (
        dated.where(F.col("trip_date").isNotNull() & (F.col("_time") != ""))
        .withColumn("start_at", start)
        .select("trip_date", "origin_id", "destination_id", "start_at", (F.col("start_at") + F.col("_secs")).alias("end_at"), *by)
    )


def date_of(moment: Column) -> Column:
    """The calendar date of a moment in seconds."""
    return F.date_from_unix_date(F.floor(moment / 86_400).cast("int"))


def timed_movements(timed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each timed trip's departure at its start and arrival at its end: ``station_id, moment,
    departures, arrivals`` and the columns ``by``; ends without a station are left out."""
    ends = F.array(
        F.struct(F.col("origin_id").alias("station_id"), F.col("start_at").alias("moment"), F.lit(1).alias("departures"), F.lit(0).alias("arrivals")),
        F.struct(F.col("destination_id").alias("station_id"), F.col("end_at").alias("moment"), F.lit(0).alias("departures"), F.lit(1).alias("arrivals")),
    )
    return timed.select(*by, F.inline(ends)).where(F.col("station_id").isNotNull())


def trip_end_events(trips: DataFrame) -> DataFrame:
    """Two rows per trip: its departure at the origin and its arrival at the
    destination, both keyed by the start weekday."""
    ends = F.array(
        F.struct(F.lit("departures").alias("direction"), F.col("origin_id").alias("station_id")),
        F.struct(F.lit("arrivals").alias("direction"), F.col("destination_id").alias("station_id")),
    )
    return trips.select("batch_id", "weekday", F.inline(ends)).select("batch_id", "direction", "weekday", "station_id")


def daily_station_summary(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures and arrivals per ``batch_id, trip_date, station_id`` and the columns ``by``.

    Each trip is emitted once per end with a one-hot (departure, arrival) pair,
    then summed; a null station is one group.
    """
    ends = F.array(
        F.struct(
            F.col("origin_id").alias("station_id"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.col("destination_id").alias("station_id"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    return (
        trips.select("batch_id", "trip_date", "weekday", *by, F.inline(ends))
        .groupBy("batch_id", "trip_date", "weekday", *by, "station_id")
        .agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"))
    )
