"""Start fields in odd shapes. All rows are made up for the tests."""

from pyspark.sql import functions as F

from dockstat.functions import start_form, start_text_from_field
from dockstat.operators import checks

DATED = '{"$date": "2024-03-05T08:00"}'
FIELDS = [
    (None, "missing", None),
    (DATED, "object", "2024-03-05T08:00"),
    (f" \x0b{DATED}\r\n\f", "object", "2024-03-05T08:00"),
    (f"{DATED}\u2028", "text", "2024-03-05T08:00"),
    (f"{DATED} x", "text", f"{DATED} x"),
    (f"{DATED}, {DATED}", "text", f"{DATED}, {DATED}"),
    ('{"b": "2024-03-05", "a": "x"}', "object", "2024-03-05"),
    ('{"$date": null}', "object", None),
    ("{}", "object", None),
    (' ["2024-03-05"]', "array", "2024-03-05"),
    ("[5]", "array", None),
    ("[]] [", "text", "[]] ["),
    ("2024-03-05", "text", "2024-03-05"),
    ('"2024-03-05"', "text", '"2024-03-05"'),
    ("", "text", ""),
]


def test_form_and_text(spark):
    raw = F.col("raw")
    fields = spark.createDataFrame([(field,) for field, _, _ in FIELDS], "raw string")
    found = fields.select(raw, start_form(raw), start_text_from_field(raw)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(FIELDS, key=str)


def test_quality_report_with_missing_and_repeated_rows(spark):
    fields = [None, None, DATED, DATED, "2024-03-05", '{"$date": "2024-02-30"}', ""]
    records = spark.createDataFrame([(field,) for field in fields], "unplug_hourTime string")
    found = checks.start_text_quality(records).collect()
    assert {tuple(row) for row in found} == {("missing", False, 2), ("object", True, 2), ("text", True, 1), ("object", False, 1), ("text", False, 1)}


def test_fields_in_the_common_form_are_not_parsed_as_json(spark):
    """The pattern of the common form is tried first; parsing comes in a later branch."""
    for value in (start_form, start_text_from_field):
        fields = spark.range(1).select(value(F.col("id").cast("string")).alias("value"))
        plan = fields._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("RLIKE") < plan.index("parseJson")
