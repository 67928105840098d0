"""Declared schemas of the input tables and of the stored logs.

Every reader passes one of these to ``spark.read.schema(...)`` so no job pays for
schema inference and a drifted column type fails at the scan, not deep in a plan.
"""

from pyspark.sql import types as T

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("docks", T.IntegerType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
    ]
)

DOCK_HISTORY = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("docks", T.IntegerType()),
    ]
)

TRIP_FILES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("byte_hint", T.LongType()),
    ]
)

TRIP_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("unplug_hourTime", T.StringType()),
        T.StructField("idunplug_station", T.LongType()),
        T.StructField("idplug_station", T.LongType()),
        T.StructField("unplug_dock", T.IntegerType()),
        T.StructField("plug_dock", T.IntegerType()),
        T.StructField("travel_secs", T.LongType()),
        T.StructField("rider_kind", T.IntegerType()),
        T.StructField("age_band", T.IntegerType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("rider_day_code", T.StringType()),
    ]
)

TRIP_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

COUNT_LOGS = T.StructType(
    [
        T.StructField("direction", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

COVERAGE_LOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

PROFILE_DOCS = T.StructType(
    [
        T.StructField("direction", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TABLES = {
    "stations": STATIONS,
    "dock_history": DOCK_HISTORY,
    "trip_files": TRIP_FILES,
    "trip_records": TRIP_RECORDS,
    "trip_lines": TRIP_LINES,
    "count_logs": COUNT_LOGS,
    "coverage_log": COVERAGE_LOG,
    "profile_docs": PROFILE_DOCS,
}
