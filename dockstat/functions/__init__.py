"""Column expressions shared by the operators. All are built-in Spark functions,
so they run inside whole-stage codegen with no Python in the row path."""

from dockstat.functions.json_text import (
    first_field_string,
    integer_or_absent,
    json_array_of,
    single_json_value,
    strip_ascii_space,
    variant_string,
)
from dockstat.functions.start_time import (
    calendar_day,
    start_form,
    start_text_from_field,
    trip_date_from_text,
    weekday_of,
)

__all__ = [
    "calendar_day",
    "first_field_string",
    "integer_or_absent",
    "json_array_of",
    "single_json_value",
    "start_form",
    "start_text_from_field",
    "strip_ascii_space",
    "trip_date_from_text",
    "variant_string",
    "weekday_of",
]
