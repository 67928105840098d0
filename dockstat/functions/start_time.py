"""The trip start rule: from the raw start field to a calendar date and weekday.

The start field arrives in several shapes: an object such as
``{"$date": "2024-03-05T08:13:22.000+0100"}``, a one-element array, a plain
string, or junk. The start text is the object's first field, the array's first
element, or the text itself. Its calendar date is read straight from the text
(year at characters 1-4, month at 6-7, day at 9-10, any separators), with no
time-zone conversion: the local date the rider saw is the one that counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockstat.functions.json_text import (
    first_field_string,
    single_json_value,
    strip_ascii_space,
    variant_string,
)

# The common delivered form, which is valid JSON whose first field is a string:
# {"$date": "<text without quotes, backslashes or control characters>"}.
_CANONICAL_START = r'^\{"\$date": "([^"\\\x00-\x1f]*)"\}$'

# Four digits, one separator, two digits, one separator, two digits, after a
# marker that keeps any text that does not match from parsing as a date.
_DATE_PREFIX = r"(?s)^#([0-9]{4}).([0-9]{2}).([0-9]{2})$"


def _is_canonical(raw: Column) -> Column:
    return raw.rlike(_CANONICAL_START)


def _is_json(text: Column, value: Column, opening: str) -> Column:
    """Whether a trimmed text is one JSON object or array; a text that opens otherwise is not parsed."""
    return F.startswith(text, F.lit(opening)) & value.isNotNull()


def start_text_from_field(raw: Column) -> Column:
    """Start text of a start field stored as JSON text.

    Null for a null field. When the field, trimmed of white space, is one JSON
    object: the value of its first field if that is a string, else null. When it
    is one JSON array: its first element if that is a string, else null.
    Otherwise the text itself.
    """
    text = strip_ascii_space(raw)
    value = single_json_value(text)
    # The first condition is the only one that every row evaluates, so it is the cheap one.
    return (
        F.when(_is_canonical(raw), F.regexp_extract(raw, _CANONICAL_START, 1))
        .when(_is_json(text, value, "{"), first_field_string(text))
        .when(_is_json(text, value, "["), variant_string(F.variant_get(value, "$[0]", "variant")))
        .otherwise(raw)
    )


def trip_date_from_text(start_text: Column) -> Column:
    """Calendar date at the fixed offsets of the start text, null unless real.

    The first ten characters are rewritten to ``yyyy-MM-dd`` when they are
    digits at the date positions; anything else keeps the ``#`` marker and
    fails to parse. The text is referenced once, so the expression stays small.
    """
    marked = F.concat(F.lit("#"), F.substring(start_text, 1, 10))
    return F.regexp_replace(marked, _DATE_PREFIX, "$1-$2-$3").try_cast("date")


def weekday_of(date: Column) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(date)


def calendar_day(date: Column) -> Column:
    """The date written as ``yyyy MM dd``."""
    return F.date_format(date, "yyyy MM dd")


def start_form(raw: Column) -> Column:
    """Shape of a start field: missing, object, array or text."""
    text = strip_ascii_space(raw)
    value = single_json_value(text)
    # The pattern's end also matches before a final line separator, which JSON does not allow.
    return (
        F.when(_is_canonical(raw) & F.endswith(raw, F.lit("}")), F.lit("object"))
        .when(raw.isNull(), F.lit("missing"))
        .when(_is_json(text, value, "{"), F.lit("object"))
        .when(_is_json(text, value, "["), F.lit("array"))
        .otherwise(F.lit("text"))
    )
