"""UTC date and time expressions, based on epoch seconds and independent of the session time zone."""

from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

from roomtide.functions.numbers import any_of

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
_MAX_DAY_RANGES = 16

# CSV and JSON writer options for lossless ISO 8601 timestamps.
ISO_UTC = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the Unix epoch to ``time``."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    return timestamp_seconds(period_index(time, seconds) * seconds)


def is_on_days(time: str, epoch_days: Collection[int]) -> Column:
    """Check whether ``time`` falls on one of ``epoch_days``, allowing Parquet predicate pushdown.

    The days are covered by a bounded number of ranges, split at the largest gaps.
    """
    sorted_days = sorted(epoch_days)
    largest_gaps = sorted(pairwise(sorted_days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_DAY_RANGES - 1
    ]
    bounds = sorted(
        [
            *sorted_days[:1],
            *sorted_days[-1:],
            *(day for gap in largest_gaps for day in gap),
        ]
    )
    range_filters = [
        col(time).between(
            *[timestamp_seconds(lit(day * DAY)) for day in (first, last + 1)]
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return any_of(range_filters) & period_index(time, DAY).isin(sorted_days)


def second_bitmask(time: Column | str) -> Column:
    """Encode the second of the minute as a single bit, for aggregation with ``bit_or``."""
    second = pmod(unix_seconds(time), MINUTE).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), second)


def add_seconds(time: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the month in UTC."""
    return trunc(utc_date(time), "month")


def utc_hour(time: Column | str) -> Column:
    return pmod(period_index(time, HOUR), lit(24)).cast("int")


def utc_weekday(time: Column | str) -> Column:
    """Return the ISO weekday in UTC (Monday is 1, Sunday is 7)."""
    return weekday(utc_date(time)) + 1


def iso_text(time: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, including fractional seconds only if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_string = timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")
    return concat(replace(utc_string, lit(" "), lit("T")), lit("Z"))
