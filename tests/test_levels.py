"""Changes of a station's level against a search of all splits. All shares are made up."""

import datetime
import itertools
import math
import os

import numpy as np

from dockstat import jobs
from dockstat.operators import levels


def _search(shares):
    """Every split into runs of at least four weeks, straight from the definition."""
    count = len(shares)
    penalty = 3 * math.log(count) * np.mean(np.diff(shares) ** 2) / 2
    found = []
    for more in range(count // 4):
        for cuts in itertools.combinations(range(4, count - 3), more):
            edges = [0, *cuts, count]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                found.append((sum(((shares[a:b] - shares[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * more, edges[:-1]))
    least = min(cost for cost, _ in found)
    return min((edges for cost, edges in found if cost <= least + 1e-9 * found[0][0]), key=lambda edges: (len(edges), edges))


def test_runs_match_a_search_of_all_splits():
    draw = np.random.default_rng(2)
    for case in range(60):
        shares = draw.normal(0.1, 0.01, 17) + np.repeat(draw.choice([0, 0.02, 0.05], 4), [4, 4, 4, 5])
        if case % 3 == 0:
            shares = shares.round(1)
        assert levels.level_runs(shares) == _search(shares), shares
    assert levels.level_runs(np.zeros(30)) == [0]
    assert levels.level_runs(np.array([0.0, 1.0] * 3)) == [0]
    assert levels.level_runs(np.repeat([0.1, 0.3], 6)) == [0, 6]


def test_a_planted_shift_is_found_and_half_weeks_do_not_count(spark):
    monday = datetime.date(2024, 1, 1)
    rows = []
    for day in range(7 * 20 + 3):
        moved = 30 if day >= 7 * 12 else 10
        date = monday + datetime.timedelta(day)
        rows += [("a", date, date.weekday(), 1, moved + day % 2, 0), ("a", date, date.weekday(), 2, 100 - moved, 0), ("a", date, date.weekday(), None, 0, 100 + day % 2)]
    rows.append(("b", monday + datetime.timedelta(7 * 20), 0, 9, 1, 0))
    summary = spark.createDataFrame(rows, "batch_id string, trip_date date, weekday int, station_id long, departures long, arrivals long")
    found = sorted(map(tuple, levels.station_usage_levels(summary).collect()))
    week = [monday + datetime.timedelta(7 * n) for n in range(20)]
    assert [row[:4] for row in found] == [(s, *span) for s in (1, 2) for span in ((week[0], week[11], 12), (week[12], week[19], 8))]
    assert abs(found[0][4] - 10.5 / 201) < 1e-3
    assert levels.station_usage_levels(summary.limit(0)).isEmpty()


def test_runs_cover_all_weeks(spark, data_root):
    rows = jobs.station_usage_levels(spark, os.path.join(data_root, "sf0.01")).toPandas()
    weeks = rows.groupby("station_id").weeks.sum()
    assert weeks.nunique() == 1 and (rows.weeks >= 4).all()
