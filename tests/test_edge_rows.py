"""Rare rows with hand-computed results. All rows are made up."""

import datetime

from dockstat import schemas
from dockstat.functions.json_text import first_field_string
from dockstat.operators import checks, deliveries, trips, versions
from dockstat.plans import stages
from dockstat.sources import logs
from dockstat.streaming import trip_line_profile
from pyspark.sql import functions as F

DAY = datetime.date


def _at(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 3, day)


def _tables(spark):
    """Files a (delivered twice) and b; 4 and 5 March 2024 are a Monday and a Tuesday."""
    files = [(1, "a.json", _at(1)), (2, "b.json", _at(2)), (3, "a.json", _at(3))]
    files = spark.createDataFrame([(*row, DAY(2024, 3, 5)) for row in files], "delivery_id long, file_name string, landed_at timestamp, period_start date")
    rows = [
        ("r1", 1, "2024-03-04", 1, 2),
        ("r2", 1, "2024-03-04", 1, 2),
        ("r2", 3, "2024-03-04", 1, 2),
        ("r3", 3, "2024-03-05", None, 1),
        ("r3", 3, "2024-03-05", None, 1),
        ("r4", 2, "2024-03-04", 2, 2),
        ("r5", 2, None, 2, 1),
    ]
    return files, spark.createDataFrame(rows, "record_id string, delivery_id long, unplug_hourTime string, idunplug_station long, idplug_station long")


def test_deliveries(spark):
    files, records = _tables(spark)
    changes = deliveries.redelivery_changes(files, records).collect()
    assert [tuple(row) for row in changes] == [("a.json", 1, 3, 1, 1, 1)]
    assert [tuple(row) for row in deliveries.repeated_trip_records(records).collect()] == [("r3", 3, 2)]
    dated = trips.trip_start_dates(deliveries.current_trip_records(records, files))
    late = deliveries.late_trip_records(dated, files).select("record_id", "days_early").collect()
    assert sorted(map(tuple, late)) == [("r2", 1), ("r4", 1)]


def test_log_check_has_a_row_for_a_coverage_line_alone(spark):
    count_lines = spark.createDataFrame([], schemas.COUNT_LOGS)
    coverage = spark.createDataFrame([(4, '{"0": 1}')], "line_no long, value string")
    found = checks.log_consistency_check(logs.count_log_entries(count_lines), logs.coverage_log_entries(coverage), count_lines, coverage)
    assert [tuple(row) for row in found.collect()] == [(4, None, None, None, False)]


def test_a_version_that_supersedes_an_empty_one(spark):
    docs = spark.createDataFrame([("arrivals", _at(1), "[]"), ("arrivals", _at(2), "[[7, 0, 1.5]]")], "direction string, written_at timestamp, value string")
    found = versions.profile_version_changes(docs).collect()
    assert [tuple(row) for row in found] == [("arrivals", 7, 0, None, 1.5, 1.5)]


def test_long_first_fields(spark):
    long = "x\\\\" * 100_000
    texts = spark.createDataFrame([('{"' + long + '": "2024-03-05"}',), ('{"a": "' + long + '"}',)], "text string")
    lengths = texts.select(F.length(first_field_string(F.col("text"))).alias("n")).collect()
    assert sorted(row.n for row in lengths) == [10, 200_000]


LINE = '{{"unplug_hourTime": {{"$date": "2024-03-0{}T08:00:00.000+0100"}}, "idunplug_station": 1, "idplug_station": 2}}'


def test_a_batch_without_valid_trips_gets_log_lines(spark, scratch):
    lines = [("a.json", 1, LINE.format(4)), ("b.json", 1, "broken")]
    stages.ingest_trip_files(spark, spark.createDataFrame(lines, schemas.TRIP_LINES), f"{scratch}/logs", f"{scratch}/run")
    stored = logs.read_count_log(spark, f"{scratch}/logs/count_logs").collect()
    assert sorted((row.line_no, row.direction) for row in stored) == [(0, "arrivals"), (0, "departures"), (1, "arrivals"), (1, "departures")]
    assert [row.value for row in stored if row.line_no == 1] == ["[]", "[]"]
    coverage = {row.line_no: row.value for row in logs.read_coverage_log(spark, f"{scratch}/logs/coverage_log").collect()}
    assert coverage[1] == '{"viajes totales":0}'


def test_landing_folder_job_numbers_rejected_lines_only(spark, scratch, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    (folder / "a.json").write_text("\n".join([LINE.format(4), "broken", LINE.format(5)]))
    (folder / "notes.txt").write_text("not a batch")
    found = stages.landing_folder_profile(spark, str(folder), scratch)
    assert {(row.station_id, row.weekday, row.mean_total, row.total_trips) for row in found.collect()} == {(s, w, 1.0, 2) for s in (1, 2) for w in (0, 1)}
    assert [tuple(row) for row in spark.read.parquet(f"{scratch}/quarantine").collect()] == [("a.json", 2, "broken", "not_json")]


def test_streaming_over_part_files_keeps_the_earlier_profile(spark, scratch):
    source, out = f"{scratch}/trip_lines.parquet", f"{scratch}/out"
    spark.createDataFrame([("a.json", 1, LINE.format(4)), ("a.json", 2, LINE.format(5))], schemas.TRIP_LINES).repartition(2).write.parquet(source)
    first = trip_line_profile.run_to_completion(spark, f"{source}*", out, f"{scratch}/checkpoints")
    assert first.count() == 4
    spark.createDataFrame([("a.json", 3, LINE.format(6))], schemas.TRIP_LINES).write.mode("append").parquet(source)
    assert trip_line_profile.run_to_completion(spark, f"{source}*", out, f"{scratch}/checkpoints").count() == 6
    assert first.count() == 4
