"""Parse fields, numbers, timestamps and file paths from strings. Malformed input yields null.

Each cast is guarded by a regex because Spark's casts are too permissive for sensor data: they
would parse ``72F`` as the number 72 and ``2024`` as 2024-01-01.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    split,
    struct,
    substring_index,
    timestamp_seconds,
    trim,
    when,
)

from roomtide.functions.numbers import as_column

_NUMBER_PATTERN = (
    r"\A(?:[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?|Infinity)|NaN)\z"
)
_EPOCH_PATTERN = r"\A\d{1,10}\z"
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_TIMESTAMP_TZ_PATTERN = _DATETIME_PATTERN + r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_TIMESTAMP_NTZ_PATTERN = _DATETIME_PATTERN + r"\z"
_SENSOR_FILE_SUFFIX = ".csv"


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive ``columns`` in a generator so that downstream filters do not recompute them.

    Catalyst inlines projection expressions into downstream filters, but not generator expressions.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(as_column(value).cast("string"))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""


def split_fields(text: Column | str, num_fields: int, separator: str = ",") -> Column:
    """Split into up to ``num_fields`` fields plus one element for any remainder, ignoring quoting."""
    return split(text, re.escape(separator), num_fields + 1)


def field(fields: Column | str, position: int) -> Column:
    """Return the trimmed field at zero-based ``position``, or null if it is out of bounds."""
    return trim(get(fields, position))


def parse_number(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds (up to ten digits) as a timestamp."""
    return timestamp_seconds(when(text.rlike(_EPOCH_PATTERN), text.try_cast("bigint")))


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 datetime as a timestamp, assuming UTC if it has no time zone."""
    text_with_tz = when(text.rlike(_TIMESTAMP_TZ_PATTERN), text).when(
        text.rlike(_TIMESTAMP_NTZ_PATTERN), concat(text, lit("Z"))
    )
    return text_with_tz.try_cast("timestamp")


def is_sensor_file(path: Column | str) -> Column:
    """Check whether the path ends in ``/<room>/<sensor>.csv``."""
    path, room_and_file = as_column(path), substring_index(path, "/", -2)
    return (
        path.endswith(_SENSOR_FILE_SUFFIX)
        & ~path.endswith(f"/{_SENSOR_FILE_SUFFIX}")
        & ~room_and_file.startswith("/")
        & (room_and_file != path)
    )


def room_from_path(path: Column | str) -> Column:
    return substring_index(substring_index(path, "/", -2), "/", 1)


def sensor_of_file(path: Column | str) -> Column:
    filename = substring_index(path, "/", -1)
    return left(filename, length(filename) - len(_SENSOR_FILE_SUFFIX))
