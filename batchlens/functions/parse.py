"""Strict parsing of text fields into typed columns.

All checks are built-in expressions, so they run inside whole-stage code
generation. Regular expressions end in ``\\z`` rather than ``$``: Java's ``$``
also matches before a final line terminator, which would accept ``"12\\r"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
ISO_MILLIS_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9]\.[0-9]{3})\z"


def strict_int(text: Column, type_name: str = "int") -> Column:
    """Base-10 integer: optional leading '-', ASCII digits, nothing else.

    Null when the text has another shape or the value is out of range for
    ``type_name`` (``int`` or ``bigint``).
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def split_fields(text: Column, separator_regex: str) -> Column:
    """Split on every separator, keeping empty and trailing fields."""
    return F.split(text, separator_regex, -1)


def field(fields: Column, i: int) -> Column:
    """The i-th field (1-based), null when the array is shorter."""
    return F.get(fields, i - 1)


def strict_date(text: Column) -> Column:
    """A real calendar date written year-month-day (4-digit year, 1-2 digit month and day)."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def iso_millis_ntz(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS`` without zone, as a TIMESTAMP_NTZ; null otherwise.

    The value is built from its fields, so no session time zone is involved
    (a wall-clock time inside a daylight-saving gap stays as written), and an
    impossible date or time gives null.
    """
    def part(i, type_name):
        return F.regexp_extract(text, ISO_MILLIS_TEXT, i).cast(type_name)
    built = F.try_make_timestamp_ntz(part(1, "int"), part(2, "int"), part(3, "int"), part(4, "int"),
                                     part(5, "int"), part(6, "decimal(8,6)"))
    return F.when(text.rlike(ISO_MILLIS_TEXT), built)


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters with code point <= U+0020."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def sorted_code_points(text: Column) -> Column:
    """The text's code points sorted ascending and concatenated.

    ``split(s, '')`` separates code points (surrogate pairs stay together), and
    sorting strings of one code point each compares them by code point.
    """
    return F.array_join(F.array_sort(F.split(text, "")), "")
