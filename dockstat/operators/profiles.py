"""Mean profiles: counts divided by observed days, per station and weekday.

Means use true division and stay unrounded doubles. The divisor is network
wide, the same for every station of a weekday; a station weekday without a
movement has no row (no zero fill). Totals add the two direction means, so a
round trip counts once at each end.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstat.operators.counts import attach_divisors


def mean_per_day(counts: DataFrame, divisors: DataFrame) -> DataFrame:
    """``station_id, weekday, mean_trips`` = merged trips / the weekday's days."""
    return attach_divisors(counts, divisors).select(
        "station_id", "weekday", (F.col("trips") / F.col("days")).alias("mean_trips")
    )


def direction_profile_rows(mean_departures: DataFrame, mean_arrivals: DataFrame) -> DataFrame:
    """Both direction profiles as one table with a ``direction`` column."""
    columns = ["station_id", "weekday", "mean_trips"]
    return mean_departures.select(F.lit("departures").alias("direction"), *columns).unionByName(
        mean_arrivals.select(F.lit("arrivals").alias("direction"), *columns)
    )


def station_movements(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Departures and arrivals per station and weekday, summed over batches."""
    return summary.groupBy("station_id", "weekday", *by).agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"),
    )


def profile_from_movements(movements: DataFrame, divisors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The full profile row: days, both counts, both means and their total."""
    with_days = attach_divisors(movements, divisors)
    mean_departures = F.col("departures") / F.col("days")
    mean_arrivals = F.col("arrivals") / F.col("days")
    return with_days.select(
        "station_id",
        "weekday",
        *by,
        "days",
        "departures",
        "arrivals",
        mean_departures.alias("mean_departures"),
        mean_arrivals.alias("mean_arrivals"),
        (mean_departures + mean_arrivals).alias("mean_total"),
    )


def station_weekday_profile(summary: DataFrame, divisors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile of every station weekday with a movement, from the daily summary; split by the
    columns ``by`` if any are given."""
    return profile_from_movements(station_movements(summary, by), divisors, by)
