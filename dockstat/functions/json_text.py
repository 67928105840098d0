"""Strict JSON checks on text columns.

Spark's JSON parsers stop after the first complete value and ignore what
follows, so ``{"a": 1} junk`` would pass a plain ``try_parse_json``. A text is
exactly one JSON value only if it still parses when embedded as the single
element of an array *and* as the value of an object: trailing content after a
closing bracket breaks the object form, and trailing content after a closing
brace breaks the array form. A text without a closing bracket can't end the array
early, so there the array form is enough if it holds one element.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = " \t\n\x0b\f\r"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def strip_ascii_space(text: Column) -> Column:
    """Remove ASCII white space at both ends (Spark's ``trim`` removes only spaces)."""
    return F.btrim(text, F.lit(_ASCII_SPACE))


def json_array_of(text: Column) -> Column:
    """The variant of ``text`` between array brackets, null when that doesn't parse."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def single_json_value(text: Column, in_array: Column | None = None) -> Column:
    """The variant of ``text`` when it is exactly one JSON value, else null.

    ``text`` is expected to be trimmed already; a leading byte-order mark or any
    trailing text makes the result null. A caller that keeps :func:`json_array_of` the
    text in a column gives it as ``in_array``, so that most texts are parsed only once.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    if in_array is None:
        return F.when(in_object.isNotNull(), F.variant_get(json_array_of(text), "$[0]", "variant"))
    alone = F.when(text.contains("]"), in_object.isNotNull()).otherwise(
        F.variant_get(in_array, "$[1]", "variant").isNull()
    )
    return F.when(alone, F.variant_get(in_array, "$[0]", "variant"))


def variant_string(value: Column) -> Column:
    """The string held by a variant, or null when it holds anything else."""
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"),
        F.variant_get(value, "$", "string"),
    )


def integer_or_absent(value: Column) -> Column:
    """True when a variant field is absent, JSON null or a JSON integer that fits a long."""
    return (
        value.isNull()
        | F.is_variant_null(value)
        | F.schema_of_variant(value).isin(*_INTEGER_KINDS)
    )


# In a text that is one valid JSON object: the opening brace, the first key
# (a JSON string) and its colon, then the first value when that value is a
# string, captured with its escapes. The possessive runs keep the matcher's stack
# flat however long the strings are.
_FIRST_STRING_FIELD = r'^\{\s*"[^"\\]*+(?:\\.[^"\\]*+)*+"\s*:\s*"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def json_string_content(escaped: Column) -> Column:
    """Decode the inside of a JSON string literal (only parsed when it holds escapes)."""
    decoded = F.variant_get(F.try_parse_json(F.concat(F.lit('"'), escaped, F.lit('"'))), "$", "string")
    return F.when(escaped.contains("\\"), decoded).otherwise(escaped)


def first_field_string(object_text: Column) -> Column:
    """Value of the first field, in document order, of a valid JSON object
    text when that value is a string, else null.

    Variants keep fields sorted by name, so the document order is read from
    the text itself; the caller has already checked that it is one object.
    """
    return F.when(
        object_text.rlike(_FIRST_STRING_FIELD),
        json_string_content(F.regexp_extract(object_text, _FIRST_STRING_FIELD, 1)),
    )
