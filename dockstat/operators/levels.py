"""When a station's share of all traffic changed for good."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_RUN = 4
_EQUAL = 1e-9


def weekly_shares(summary: DataFrame) -> DataFrame:
    """``station_id, weeks, shares``: each station's share of the movements of every whole week.

    Weeks run from Monday to Sunday and count if all their dates have trips. Both lists are in
    order; a week in which the station was not used has the share 0. The lists are bounded by
    the calendar, whatever the trips."""
    weekly = summary.withColumn("week", F.date_sub("trip_date", F.col("weekday")))
    trips = weekly.groupBy("week").agg(F.sum("departures").alias("trips"), F.count_distinct("trip_date").alias("dates"))
    whole = trips.where("dates = 7").select("week", "trips")
    used = weekly.where(F.col("station_id").isNotNull()).groupBy("station_id", "week").agg(F.sum(F.col("departures") + F.col("arrivals")).alias("movements"))
    share = F.struct("week", (F.col("movements") / (2 * F.col("trips"))).alias("share"))
    by_week = used.join(F.broadcast(whole), "week").groupBy("station_id").agg(F.map_from_entries(F.collect_list(share)).alias("found"))
    weeks = [row.week for row in whole.select("week").orderBy("week").collect()]
    every = F.array(*map(F.lit, weeks)).cast("array<date>")
    return by_week.select(
        "station_id", every.alias("weeks"), F.transform(every, lambda week: F.coalesce(F.element_at("found", week), F.lit(0.0))).alias("shares")
    )


def level_runs(shares: np.ndarray) -> list[int]:
    """The starts of the runs of weeks with one level each, at the least total cost.

    The cost is the squared distance of each share from its run's mean plus, for each further
    run, ``3 * v * ln(n)``, where ``v`` is half the mean squared step from week to week. Among
    equal costs the fewest runs win, then the earliest boundaries."""
    count = len(shares)
    if count < 2 * SHORTEST_RUN:
        return [0]
    centred = shares - shares.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    first, last = np.meshgrid(np.arange(count + 1), np.arange(count + 1), indexing="ij")
    size = last - first
    inner = np.where(size >= SHORTEST_RUN, squares[last] - squares[first] - (sums[last] - sums[first]) ** 2 / np.maximum(1, size), math.inf)
    penalty = 3 * math.log(count) * np.mean(np.diff(shares) ** 2) / 2
    slack = _EQUAL * inner[0, count]
    rest = [inner[:, count]]  # by number of runs and first week: the least distance of all that follows
    while len(rest) < count // SHORTEST_RUN and penalty * len(rest) < inner[0, count]:
        rest.append((inner + rest[-1]).min(axis=1))
    totals = np.array([distance[0] + penalty * more for more, distance in enumerate(rest)])
    runs = int(np.flatnonzero(totals <= totals.min() + slack)[0])
    starts = [0]
    for left in range(runs, 0, -1):
        costs = inner[starts[-1]] + rest[left - 1]
        starts.append(int(np.flatnonzero(costs <= costs.min() + slack)[0]))
    return starts


def station_usage_levels(summary: DataFrame) -> DataFrame:
    """One row for each station and run of weeks with one level: ``first_week, last_week, weeks,
    mean_share``. ``summary`` is a stored daily summary."""

    def runs(batches):
        for stations in batches:
            rows = []
            for station, weeks, shares in zip(stations.station_id, stations.weeks, stations.shares):
                starts = level_runs(np.asarray(shares, dtype=float))
                for start, end in zip(starts, [*starts[1:], len(weeks)]):
                    rows.append((station, weeks[start], weeks[end - 1], end - start, float(np.mean(shares[start:end]))))
            yield pd.DataFrame(rows, columns=["station_id", "first_week", "last_week", "weeks", "mean_share"])

    return weekly_shares(summary).mapInPandas(runs, "station_id long, first_week date, last_week date, weeks int, mean_share double")
