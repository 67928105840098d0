"""The alert stream over several triggers, restarts and re-deliveries. All trips are made up."""

import datetime
import os

from dockstat import schemas
from dockstat.operators import deliveries
from dockstat.sources import tables
from dockstat.streaming import station_alerts


def _write(spark, folder, trips):
    """``(delivery, start, origin, destination, copies)`` as one more file of the source."""
    rows = [(f"r{n}", delivery, start, origin, destination, None, None, 600, None, None, None, None) for delivery, start, origin, destination, copies in trips for n in range(copies)]
    spark.createDataFrame(rows, schemas.TRIP_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_alerts_come_and_go_as_trips_and_deliveries_arrive(spark, scratch):
    source, out, state = f"{scratch}/trips", f"{scratch}/out", f"{scratch}/state"
    current = [1]

    def run():
        ids = spark.createDataFrame([(n,) for n in current], "delivery_id long")
        station_alerts.start_station_alerts(spark, source, lambda: ids, out, state).awaitTermination()
        return {tuple(row) for row in station_alerts.read_alerts(spark, out).collect()}

    day = datetime.date(2024, 3, 4)
    assert station_alerts.read_alerts(spark, out).isEmpty()
    _write(spark, source, [(1, "2024-03-04T23:55:00", 1, 2, 5), (1, "2024-03-04T10:00:00", 3, 3, 9), (1, "no date", 4, 5, 9)])
    first = {(1, day, 23, 5, 0, "emptying"), (2, datetime.date(2024, 3, 5), 0, 0, 5, "filling")}
    assert run() == first
    assert run() == first  # a restart without new trips
    _write(spark, source, [(1, "2024-03-04T23:10:00", None, 1, 1)])
    assert run() == {(2, datetime.date(2024, 3, 5), 0, 0, 5, "filling")}
    current[:] = [2]
    _write(spark, source, [(2, "2024-03-04T12:00:00", 7, 7, 3), (2, "2024-03-04T12:30:00", 7, None, 6)])
    assert run() == {(7, day, 12, 9, 3, "emptying")}


def test_small_triggers_give_the_result_of_one(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    tables.trip_records(spark, folder).repartition(5, "record_id").write.parquet(f"{scratch}/trips")
    current = deliveries.latest_file_deliveries(tables.trip_files(spark, folder))
    station_alerts.start_station_alerts(spark, f"{scratch}/trips", lambda: current, f"{scratch}/out", f"{scratch}/state", 2).awaitTermination()
    expected = station_alerts.station_alerts(station_alerts.hourly_movements(tables.trip_records(spark, folder)), current)
    assert set(station_alerts.read_alerts(spark, f"{scratch}/out").collect()) == set(expected.collect())
    assert len([name for name in os.listdir(f"{scratch}/out/alerts") if name.isdigit()]) == 2
