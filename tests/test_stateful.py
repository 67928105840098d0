"""Logs, documents, incremental refresh and streaming: round trips and
invariants against the one-shot batch results."""

import datetime
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockstat import jobs
from dockstat.operators import deliveries, trips
from dockstat.plans import incremental, riders
from dockstat.sources import logs, tables
from dockstat.streaming import trip_line_profile
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def key_rows(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_count_log_lines_hold_exactly_the_batch_counts(spark, small):
    lines = jobs.count_log_lines(spark, small)
    elements = [(r.batch_id, r.direction, *triple) for r in lines.collect() for triple in json.loads(r.line)]
    for value in elements:
        assert all(isinstance(v, int) or v is None for v in value[2:])
    expected = sorted(
        [(r.batch_id, "departures", r.weekday, r.station_id, r.trips) for r in jobs.departure_counts_by_batch(spark, small).collect()]
        + [(r.batch_id, "arrivals", r.weekday, r.station_id, r.trips) for r in jobs.arrival_counts_by_batch(spark, small).collect()],
        key=str,
    )
    assert sorted(elements, key=str) == expected


def test_count_log_lines_read_back(spark, small, scratch):
    lines = jobs.count_log_lines(spark, small)
    stored = lines.select("direction", F.lit(0).cast("long").alias("line_no"), F.col("line").alias("value"))
    back = logs.count_log_entries(stored).groupBy("direction").agg(F.sum("trips")).collect()
    total = jobs.total_trips(spark, small).first()[0]
    assert {r[1] for r in back} == {total}


def test_coverage_log_lines(spark, small):
    lines = {r.batch_id: json.loads(r.line) for r in jobs.coverage_log_lines(spark, small).collect()}
    days = {}
    for r in jobs.observed_days_by_batch(spark, small).collect():
        days.setdefault(r.batch_id, {})[str(r.weekday)] = r.days
    trips = {r.batch_id: r.trips for r in jobs.batch_trip_counts(spark, small).collect() if r.trips > 0}
    assert set(lines) == set(trips)
    for batch, line in lines.items():
        assert line == {**days[batch], "viajes totales": trips[batch]}


def test_profile_documents_round_trip(spark, small):
    documents = {r.direction: r.document for r in jobs.profile_documents(spark, small).collect()}
    for direction, query in (("departures", jobs.mean_departures), ("arrivals", jobs.mean_arrivals)):
        parsed = json.loads(documents[direction])
        assert all(isinstance(s, int) or s is None for s, _, _ in parsed)
        assert all(isinstance(w, int) for _, w, _ in parsed)
        assert sorted(map(tuple, parsed), key=str) == sorted(
            ((r.station_id, r.weekday, r.mean_trips) for r in query(spark, small).collect()), key=str
        )
        stored = spark.createDataFrame(
            [(direction, documents[direction])], "direction string, value string"
        ).withColumn("written_at", F.current_timestamp())
        back = logs.profile_doc_entries(stored).select("station_id", "weekday", "mean_trips")
        assert_same_rows(back.collect(), [tuple(e) for e in parsed])


def test_direction_rows_sum_to_total(spark, small):
    stacked = jobs.direction_profile_rows(spark, small).groupBy("station_id", "weekday").agg(
        F.sum("mean_trips").alias("m")
    )
    assert_same_rows(stacked.collect(), [tuple(r) for r in jobs.mean_total_usage(spark, small).collect()])


def test_balance_invariants(spark, small):
    assert all(r.balanced for r in jobs.direction_balance_check(spark, small).collect())
    assert jobs.batch_trip_counts(spark, small).agg(F.sum("trips")).first()[0] == jobs.total_trips(spark, small).first()[0]


def test_divisor_overlap_identity(spark, small):
    default = {r.weekday: r.days for r in jobs.weekday_divisors(spark, small).collect()}
    distinct = {r.weekday: r.days for r in jobs.weekday_divisors_distinct_dates(spark, small).collect()}
    extra = {}
    for r in jobs.batch_date_overlaps(spark, small).collect():
        extra[r.weekday] = extra.get(r.weekday, 0) + r.batches - 1
    assert {w: default[w] - distinct[w] for w in default} == {w: extra.get(w, 0) for w in default}


def test_missing_divisor_fails(spark):
    from dockstat.operators.counts import attach_divisors

    counts = spark.createDataFrame([(3, 1, 5)], "weekday int, station_id long, trips long")
    divisors = spark.createDataFrame([(2, 4)], "weekday int, days long")
    with pytest.raises(Exception, match="no observed days for weekday 3"):
        attach_divisors(counts, divisors).collect()


def _profile_rows(df):
    return [tuple(r) for r in df.select(
        "station_id", "weekday", "days", "departures", "arrivals", "mean_departures", "mean_arrivals", "mean_total"
    ).collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_in_small_runs_equals_one_shot(spark, data_root, scratch, scale):
    tables_dir = os.path.join(data_root, scale)
    records = tables.trip_records(spark, tables_dir)
    files = tables.trip_files(spark, tables_dir)
    state = f"{scratch}/state"
    applied = incremental.apply_deliveries(spark, records, files, state, max_deliveries=5)
    assert applied == 5
    while incremental.apply_deliveries(spark, records, files, state, max_deliveries=7):
        pass
    result = incremental.incremental_profile_refresh(spark, records, files, state)
    expected = _profile_rows(jobs.station_weekday_profile(spark, tables_dir))
    assert_same_rows(_profile_rows(result), expected)


def test_incremental_replay_and_out_of_order_redelivery(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    records = tables.trip_records(spark, tables_dir)
    files = tables.trip_files(spark, tables_dir)
    state = f"{scratch}/state"
    newest_first = files.orderBy(F.col("landed_at").desc()).collect()
    for row in newest_first:
        one = files.where(F.col("delivery_id") == row.delivery_id)
        incremental.apply_deliveries(spark, records, one, state)
        incremental.apply_deliveries(spark, records, one, state)
    result = incremental.profile_from_state(spark, state)
    assert_same_rows(_profile_rows(result), _profile_rows(jobs.station_weekday_profile(spark, tables_dir)))


def test_streaming_with_restarts_equals_batch(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "odd")
    lines = pq.read_table(os.path.join(tables_dir, "trip_lines.parquet")).to_pandas()
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Lines land in several files and in reverse order.
    chunks = [lines.iloc[i::4] for i in range(4)][::-1]
    out, checkpoints = f"{scratch}/out", f"{scratch}/checkpoints"
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(os.path.join(landing, f"part-{i}.parquet"), index=False)
        trip_line_profile.run_to_completion(spark, landing, out, checkpoints, max_files_per_trigger=1)
    trip_line_profile.run_to_completion(spark, landing, out, checkpoints)
    result = trip_line_profile.read_profile(spark, out)
    expected = jobs.raw_files_weekday_profile(spark, tables_dir).drop("total_trips")
    assert_same_rows(_profile_rows(result), _profile_rows(expected))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == jobs.malformed_trip_lines(spark, tables_dir).count()


def test_monthly_riders_stay_near_the_exact_count_in_any_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    records, files = tables.trip_records(spark, folder), tables.trip_files(spark, folder)
    riders.monthly_station_riders(spark, records, files, f"{scratch}/state", max_deliveries=7)
    found = riders.monthly_station_riders(spark, records, files, f"{scratch}/state")
    used = trips.trips_from_records(deliveries.current_trip_records(records, files), ["rider_day_code"]).where("rider_day_code IS NOT NULL")
    month = F.trunc("trip_date", "month").alias("month")
    ends = used.select("rider_day_code", month, F.explode(F.array("origin_id", "destination_id")).alias("station_id")).where("station_id IS NOT NULL")
    exact = {tuple(row[:2]): row[2] for row in ends.groupBy("station_id", "month").agg(F.count_distinct("rider_day_code")).collect()}
    got = {(row.station_id, row.month): row.riders for row in found.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - exact[key]) <= max(2, 0.05 * exact[key]) for key in exact)


def test_a_redelivered_file_replaces_its_riders(spark, scratch):
    # Made-up files: the second delivery of "a" holds one other rider in another month, that of "b" none.
    at = datetime.datetime
    files = spark.createDataFrame(
        [(n, name, at(2024, 5, n)) for n, name in enumerate("abab", 1)], "delivery_id long, file_name string, landed_at timestamp"
    )
    rows = [(1, "2024-03-04", f"rider{n}") for n in range(3000)] + [(2, "2024-03-05", "other"), (3, "2024-04-01", "new"), (4, "no date", "lost")]
    records = spark.createDataFrame(
        [(f"r{n}", delivery, day, 1, 2, code) for n, (delivery, day, code) in enumerate(rows)],
        "record_id string, delivery_id long, unplug_hourTime string, idunplug_station long, idplug_station long, rider_day_code string",
    )
    found = riders.monthly_station_riders(spark, records, files, scratch, max_deliveries=2).collect()
    assert {row.station_id for row in found} == {1, 2} and all(abs(row.riders - 3001) < 100 for row in found)
    found = riders.monthly_station_riders(spark, records, files, scratch).collect()
    assert {tuple(row) for row in found} == {(1, datetime.date(2024, 4, 1), 1), (2, datetime.date(2024, 4, 1), 1)}
