"""Raw JSON Lines trip files read from a real landing folder.

All trip lines below are made up for the tests.
"""

import os

import pytest

from dockstat.operators import  trips

FILE_A = "\n".join(
    [
        '{"unplug_hourTime": {"$date": "2024-01-01T00:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 2}',
        '{"unplug_hourTime": {"$date": "2024-01-01T09:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 2}',
        '{"unplug_hourTime": {"$date": "2024-01-07T23:00:00.000+0100"}, "idunplug_station": 2, "idplug_station": 3}',
        '{"unplug_hourTime": {"$date": "2024-01-08T00:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 1}',
        '{"unplug_hourTime": {"$date": "2024-01-0',
    ]
)
FILE_B = "\n".join(
    [
        '{"unplug_hourTime": {"$date": "2024-01-08T10:00:00.000+0100"}, "idunplug_station": 2, "idplug_station": 1}',
        '{"unplug_hourTime": {"$date": "2024-01-09T10:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 3}',
        '{"unplug_hourTime": {"$date": "2024-01-15T10:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 2}',
    ]
)
VALID_TRIP = '{"unplug_hourTime": {"$date": "2024-01-02T10:00:00.000+0100"}, "idunplug_station": 9, "idplug_station": 9}'

DIRTY = "\n".join(
    [
        '{"unplug_hourTime": {"$date": "2024-01-01T00:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 2, "extra": true}',
        '{"unplug_hourTime": "2024-01-02T00:00:00Z", "idunplug_station": 1, "idplug_station": 2}',
        '{"unplug_hourTime": ["2024-01-03T00:00:00Z"], "idunplug_station": 1, "idplug_station": 2}',
        '{"unplug_hourTime": {"when": "2024/02/29 08:00"}, "idunplug_station": 1, "idplug_station": 2}',
        '{"unplug_hourTime": {"$date": "2024-01-05T00:00:00.000+0100"}, "idunplug_station": null, "idplug_station": 2}',
        '{"unplug_hourTime": {"$date": "2024-02-30T00:00:00.000+0100"}, "idunplug_station": 1, "idplug_station": 2}',
        '{"idunplug_station": 1, "idplug_station": 2}',
        '{"unplug_hourTime": {"$date": "2024-01-01T00:00:00.000+0100"}, "idunplug_station": "x", "idplug_station": 2}',
        "not json",
    ]
)


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text + "\n")


@pytest.fixture()
def seven_trip_folder(scratch):
    write(scratch, "a.json", FILE_A)
    write(scratch, "b.json", FILE_B)
    write(scratch, "notes.txt", VALID_TRIP)
    write(scratch, "resultados/x.json", VALID_TRIP)
    return scratch


def triples(rows):
    return sorted(tuple(r) for r in rows)


def test_strict_mode_fails_on_a_bad_start(spark):
    # Made-up trip rows: one with an impossible date.
    rows = spark.createDataFrame(
        [("a", 1, "f.json", '{"$date": "2024-02-30T00:00:00Z"}', 1, 2)],
        "record_id string, delivery_id long, file_name string, unplug_hourTime string, "
        "idunplug_station long, idplug_station long",
    )
    assert trips.trips_from_records(rows).count() == 0
    with pytest.raises(Exception, match="without a valid start date"):
        trips.trips_from_records(rows, strict=True).collect()
