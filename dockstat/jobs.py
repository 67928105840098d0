"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the delivered tables as
``<table>.parquet``. Jobs that also write (logs, profile tables, state) write
under a fresh folder of the session's shared checkpoint folder; see
:mod:`dockstat.workspace`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockstat import schemas, workspace
from dockstat.operators import capacity, checks, counts, deliveries, forecasts, journeys, levels, profiles, reports, trips, usage, versions
from dockstat.plans import delivered, history, incremental, riders, stages
from dockstat.sources import logs, raw_lines, tables
from dockstat.streaming import station_alerts, trip_line_profile


# Deliveries and current rows ------------------------------------------------


def latest_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.latest_file_deliveries(tables.trip_files(spark, tables_dir))


def current_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each file's latest delivery, written as the current trip table
    (partitioned by file, so a later re-delivery replaces one partition)."""
    out = f"{workspace.run_dir(spark, 'current_trip_records')}/current_trip_records"
    delivered.current_records(spark, tables_dir).hint("rebalance", "file_name").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("file_name").parquet(out)
    # A declared schema keeps the partition column a string whatever the names look like.
    schema = T.StructType(list(schemas.TRIP_RECORDS.fields) + [T.StructField("file_name", T.StringType())])
    return spark.read.schema(schema).parquet(out).select(*_CURRENT_COLUMNS)


_CURRENT_COLUMNS = [
    "record_id",
    "delivery_id",
    "file_name",
    "unplug_hourTime",
    "idunplug_station",
    "idplug_station",
    "unplug_dock",
    "plug_dock",
    "travel_secs",
    "rider_kind",
    "age_band",
    "postcode",
    "rider_day_code",
]


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.redelivery_changes(
        tables.trip_files(spark, tables_dir), tables.trip_records(spark, tables_dir)
    )


def repeated_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.repeated_trip_records(tables.trip_records(spark, tables_dir))


def trip_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.dated_records(spark, tables_dir)


def late_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.late_trip_records(
        delivered.dated_records(spark, tables_dir), tables.trip_files(spark, tables_dir)
    )


# Trips, events and per-batch counts -----------------------------------------


def trip_end_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_end_events(delivered.current_trips(spark, tables_dir))


def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered.daily_summary(spark, tables_dir).select(
        F.col("batch_id").alias("file_name"),
        "trip_date",
        "weekday",
        "station_id",
        F.col("departures").cast("long").alias("departures"),
        F.col("arrivals").cast("long").alias("arrivals"),
    )


def departure_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.departure_counts_by_batch(delivered.current_trips(spark, tables_dir))


def arrival_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.arrival_counts_by_batch(delivered.current_trips(spark, tables_dir))


def observed_dates_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.observed_dates_by_batch(delivered.current_trips(spark, tables_dir))


def observed_days_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.observed_days_by_batch(delivered.current_trips(spark, tables_dir))


def batch_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.batch_trip_counts(delivered.dated_records(spark, tables_dir))


def total_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.total_trips(delivered.current_trips(spark, tables_dir))


def merged_departure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.merge_counts(counts.departure_counts_by_batch(delivered.current_trips(spark, tables_dir)))


def merged_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.merge_counts(counts.arrival_counts_by_batch(delivered.current_trips(spark, tables_dir)))


def weekday_divisors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.weekday_divisors(counts.observed_days_by_batch(delivered.current_trips(spark, tables_dir)))


def weekday_divisors_distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.weekday_divisors_distinct_dates(delivered.current_trips(spark, tables_dir))


def batch_date_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.batch_date_overlaps(delivered.current_trips(spark, tables_dir))


def _direction_counts(summary: DataFrame, direction: str) -> DataFrame:
    """Merged counts of one direction straight from the daily summary: the sum
    over batches of per-batch counts, without a separate per-batch shuffle."""
    return counts.merged_from_summary(summary, direction)


def counts_with_divisors(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = delivered.stored_summary(spark, tables_dir)
    return counts.counts_with_divisors(
        _direction_counts(summary, "departures"),
        _direction_counts(summary, "arrivals"),
        delivered.divisors_of(summary),
    )


# Mean profiles --------------------------------------------------------------


def mean_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = delivered.stored_summary(spark, tables_dir)
    return profiles.mean_per_day(_direction_counts(summary, "departures"), delivered.divisors_of(summary))


def mean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = delivered.stored_summary(spark, tables_dir)
    return profiles.mean_per_day(_direction_counts(summary, "arrivals"), delivered.divisors_of(summary))


def _direction_means(spark: SparkSession, tables_dir: str):
    summary = delivered.stored_summary(spark, tables_dir)
    divisors = delivered.divisors_of(summary)
    return (
        profiles.mean_per_day(_direction_counts(summary, "departures"), divisors),
        profiles.mean_per_day(_direction_counts(summary, "arrivals"), divisors),
    )


def mean_total_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures mean plus arrivals mean per station weekday.

    Read off the movement aggregate: ``departures / days + arrivals / days``
    with a missing side counting 0 is, bit for bit, the sum of the two
    direction means, and needs no union and no extra shuffle."""
    return _profile(spark, tables_dir).select(
        "station_id", "weekday", F.col("mean_total").alias("mean_trips")
    )


def direction_profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.direction_profile_rows(*_direction_means(spark, tables_dir))


def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = delivered.stored_summary(spark, tables_dir)
    return profiles.station_weekday_profile(summary, delivered.divisors_of(summary))


def station_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end profile, written as the profile table of a fresh run."""
    out = f"{workspace.run_dir(spark, 'station_weekday_profile')}/profile"
    _profile(spark, tables_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def mean_profile_distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = delivered.stored_summary(spark, tables_dir)
    return profiles.station_weekday_profile(summary, delivered.divisors_of(summary, distinct_dates=True))


# Week tables ----------------------------------------------------------------


def weekly_station_tables(spark: SparkSession, tables_dir: str, first_date: str = "2024-01-08") -> DataFrame:
    """Week tables of the seven days from ``first_date``; the departures,
    arrivals and total tables are written as ``weekday, station_id, count``."""
    out = workspace.run_dir(spark, "weekly_station_tables")
    table = counts.weekly_station_tables(delivered.daily_summary(spark, tables_dir), first_date)
    table.write.mode("overwrite").parquet(f"{out}/week")
    stored = spark.read.parquet(f"{out}/week")
    for column in ("departures", "arrivals", "total"):
        stored.where(F.col(column) > 0).select("weekday", "station_id", F.col(column).alias("trips")).write.mode(
            "overwrite"
        ).parquet(f"{out}/{column}_week")
    return stored


def all_week_station_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.all_week_station_tables(delivered.daily_summary(spark, tables_dir))


# Reports on the profile -----------------------------------------------------


def station_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_net_flow(_profile(spark, tables_dir))


def top_stations_by_weekday(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_stations_by_weekday(_profile(spark, tables_dir), k)


def district_weekday_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.district_weekday_usage(
        _profile(spark, tables_dir), tables.stations(spark, tables_dir)
    )


def station_week_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_week_matrix(_profile(spark, tables_dir))


def weekday_share_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_share_of_week(_profile(spark, tables_dir))


def yearly_profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.yearly_profile_comparison(delivered.stored_summary(spark, tables_dir))


def approx_daily_departure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_departure_quantiles(delivered.stored_summary(spark, tables_dir))


def approx_top_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_origins(delivered.current_trips(spark, tables_dir))


def station_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_profile_clusters(_profile(spark, tables_dir))


def running_profile_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.running_profile_by_batch(
        delivered.stored_summary(spark, tables_dir),
        deliveries.latest_file_deliveries(tables.trip_files(spark, tables_dir)),
    )


# Checks -----------------------------------------------------------------------


def direction_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = counts.trips_by_route(delivered.current_trips(spark, tables_dir))
    return checks.direction_balance_check(delivered.stored(routes))


def unknown_station_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unknown_station_trips(delivered.daily_summary(spark, tables_dir), tables.stations(spark, tables_dir))


def stations_without_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.stations_without_trips(
        _profile(spark, tables_dir), tables.stations(spark, tables_dir)
    )


def start_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.start_text_quality(delivered.current_records(spark, tables_dir))


def log_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    count_lines = tables.count_logs(spark, tables_dir)
    return checks.log_consistency_check(
        logs.count_log_entries(count_lines),
        logs.coverage_log_entries(tables.coverage_log(spark, tables_dir)),
        count_lines,
        tables.coverage_log(spark, tables_dir),
    )


# Stored logs and documents ------------------------------------------------------


def count_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.count_log_entries(tables.count_logs(spark, tables_dir))


def coverage_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.coverage_log_entries(tables.coverage_log(spark, tables_dir))


def profile_doc_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.profile_doc_entries(tables.profile_docs(spark, tables_dir))


def profile_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = tables.profile_docs(spark, tables_dir)
    return versions.profile_version_changes(docs)


def count_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-log lines of the current trip rows, one per batch and direction,
    appended to one log per direction under a fresh run folder."""
    run = workspace.run_dir(spark, "count_log_lines")
    summary = delivered.stored_summary(spark, tables_dir)
    return logs.append_count_lines(summary, run).select("batch_id", "direction", "line")


def coverage_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage lines of the current trip rows, one per batch, also appended
    to a log under a fresh run folder."""
    run = workspace.run_dir(spark, "coverage_log_lines")
    summary = delivered.stored_summary(spark, tables_dir)
    batch_trips = summary.groupBy("batch_id").agg(F.sum("departures").cast("long").alias("trips"))
    lines = logs.coverage_log_lines(counts.observed_days_by_batch(summary), batch_trips)
    lines.write.mode("append").parquet(f"{run}/coverage_log")
    return spark.read.parquet(f"{run}/coverage_log")


def profile_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both direction profiles as interchange documents, each overwritten
    under a fresh run folder."""
    out = workspace.run_dir(spark, "profile_documents")
    mean_dep, mean_arr = _direction_means(spark, tables_dir)
    documents = logs.profile_document(mean_dep).select(
        F.lit("departures").alias("direction"), "document"
    ).unionByName(logs.profile_document(mean_arr).select(F.lit("arrivals").alias("direction"), "document"))
    documents.write.mode("overwrite").parquet(f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


# Raw trip lines -------------------------------------------------------------------


def parse_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips of the batch files' valid lines; rejected lines are
    quarantined and the typed trips written under a fresh run folder."""
    out = workspace.run_dir(spark, "parse_trip_lines")
    return stages.store_parsed_lines(tables.trip_lines(spark, tables_dir), out)


def malformed_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of batch files with their reason, written as a table."""
    out = workspace.run_dir(spark, "malformed_trip_lines")
    raw_lines.malformed_trip_lines(tables.trip_lines(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return spark.read.parquet(f"{out}/quarantine")


def trip_directory_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines.trip_directory_batches(tables.trip_lines(spark, tables_dir))


def ingest_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = workspace.run_dir(spark, "ingest_trip_files")
    return stages.ingest_trip_files(spark, tables.trip_lines(spark, tables_dir), f"{run}/logs", run)


def raw_files_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = workspace.run_dir(spark, "raw_files_weekday_profile")
    return stages.raw_files_weekday_profile(spark, tables.trip_lines(spark, tables_dir), run)


def gather_weekday_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = workspace.run_dir(spark, "gather_weekday_means")
    return stages.gather_weekday_means(
        spark, tables.count_logs(spark, tables_dir), tables.coverage_log(spark, tables_dir), run
    )


def combine_stored_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = workspace.run_dir(spark, "combine_stored_profiles")
    return stages.combine_stored_profiles(tables.profile_docs(spark, tables_dir), run).select(
        "station_id", "weekday", "mean_departures", "mean_arrivals", "mean_total"
    )


def refresh_means_with_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored logs plus the landing folder's batch files, means recomputed.

    The delivered logs are first copied into the run's log folder, which the
    job then appends to."""
    run = workspace.run_dir(spark, "refresh_means_with_new_files")
    logs.seed_log(tables.count_logs(spark, tables_dir), f"{run}/logs/count_logs")
    logs.seed_log(tables.coverage_log(spark, tables_dir), f"{run}/logs/coverage_log")
    return stages.refresh_means_with_new_files(spark, tables.trip_lines(spark, tables_dir), f"{run}/logs", run)


def incremental_profile_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = workspace.run_dir(spark, "incremental_profile_refresh")
    return incremental.incremental_profile_refresh(
        spark, tables.trip_records(spark, tables_dir), tables.trip_files(spark, tables_dir), f"{run}/state"
    )


def streaming_trip_line_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered trip lines through the streaming profile job."""
    run = workspace.run_dir(spark, "streaming_trip_line_profile")
    return trip_line_profile.run_to_completion(
        spark, f"{tables.table_path(tables_dir, 'trip_lines')}*", f"{run}/out", f"{run}/checkpoints"
    )


def _hourly_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    hours = reports.start_hours(delivered.current_records(spark, tables_dir))
    return delivered.stored(trips.daily_station_summary(hours, ["hour"]))


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical departures per station, weekday and local start hour."""
    hourly = _hourly_movements(spark, tables_dir)
    profile = reports.hourly_profile(hourly, delivered.divisors_of(hourly), "departures")
    return profile.where(F.col("hour").isNotNull())


def hourly_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical arrivals per destination, weekday and the local hour in which the trip started."""
    hourly = _hourly_movements(spark, tables_dir)
    return reports.hourly_profile(hourly, delivered.divisors_of(hourly), "arrivals")


def rider_kind_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station weekday profile split by kind of rider; days are those of all riders."""
    riders = trips.trips_from_records(delivered.current_records(spark, tables_dir), ["rider_kind"])
    summary = delivered.stored(trips.daily_station_summary(riders, ["rider_kind"]))
    return profiles.station_weekday_profile(summary, delivered.divisors_of(summary), ["rider_kind"])


def dock_balance_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each dock of each station, to spot broken docks."""
    docked = trips.trips_from_records(delivered.current_records(spark, tables_dir), ["unplug_dock", "plug_dock"])
    return usage.dock_balance_by_station(docked, tables.stations(spark, tables_dir))


def route_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The origin-destination table behind the station profile."""
    routes = delivered.stored(usage.route_counts(delivered.current_trips(spark, tables_dir)))
    return usage.route_weekday_profile(routes, delivered.divisors_of(routes))


def trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = trips.trips_from_records(delivered.current_records(spark, tables_dir), ["travel_secs"])
    return usage.trip_duration_quantiles(timed)


# What stations and riders need --------------------------------------------------


def daily_station_stock_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and free docks that each station needs at midnight to last the day."""
    return capacity.daily_station_stock_needs(trips.timed_trips(delivered.current_records(spark, tables_dir)))


def usage_per_dock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical movements per dock, by the docks that each station had on each date."""
    return capacity.usage_per_dock(delivered.stored_summary(spark, tables_dir), tables.dock_history(spark, tables_dir))


def station_departure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures of the last four weeks, forecast from the time before them."""
    return forecasts.station_departure_forecast(delivered.stored_summary(spark, tables_dir))


def rider_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where riders go in a day when they change bikes on the way."""
    timed = trips.timed_trips(delivered.current_records(spark, tables_dir), ["delivery_id", "record_id", "rider_day_code"])
    return journeys.rider_journeys(timed)


def monthly_station_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different riders of each station and month, estimated from the stored summaries of all files."""
    run = workspace.run_dir(spark, "monthly_station_riders")
    return riders.monthly_station_riders(spark, tables.trip_records(spark, tables_dir), tables.trip_files(spark, tables_dir), f"{run}/state")


def station_usage_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a station kept one share of all traffic."""
    return levels.station_usage_levels(delivered.stored_summary(spark, tables_dir))


def live_station_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered trips through the alert job and return its table."""
    run = workspace.run_dir(spark, "live_station_alerts")

    def current_deliveries() -> DataFrame:
        return deliveries.latest_file_deliveries(tables.trip_files(spark, tables_dir))

    source = f"{tables.table_path(tables_dir, 'trip_records')}*"
    station_alerts.start_station_alerts(spark, source, current_deliveries, f"{run}/out", f"{run}/checkpoints").awaitTermination()
    return station_alerts.read_alerts(spark, f"{run}/out")
