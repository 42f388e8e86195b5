"""Cleaning of the long-format readings table, the first step of most analyses.

When a series has several values for one second, deduplication keeps the maximum finite value. This
is independent of arrival order and can be applied before the shuffle, so duplicates are cheap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from roomtide.functions.clock import MINUTE, period_start
from roomtide.functions.numbers import is_finite
from roomtide.schema import (
    CLIMATE_SENSORS,
    ROOM_TIME_KEY,
    SENSOR_COLUMNS,
    SENSORS,
    SERIES,
)


def filter_keyed_readings(
    readings: DataFrame, sensors: Sequence[str] | None = None
) -> DataFrame:
    """Return readings with a non-null room and time, optionally limited to ``sensors``."""
    keyed_df = readings.filter(col("room").isNotNull() & col("time").isNotNull())
    return (
        keyed_df if sensors is None else keyed_df.filter(col("sensor").isin(*sensors))
    )


def filter_valid_readings(
    readings: DataFrame, sensors: Sequence[str] | None = None
) -> DataFrame:
    """Return readings with a room, a time and a finite value. Duplicates are kept."""
    return filter_keyed_readings(readings, sensors).filter(is_finite("value"))


def deduplicate_readings(
    readings: DataFrame, sensors: Sequence[str] | None = None
) -> DataFrame:
    """Return the maximum valid value per room, sensor and time."""
    return unpack_readings(pack_readings(readings, sensors)).select(
        *SERIES, "time", "value"
    )


def pack_readings(
    readings: DataFrame, sensors: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate readings and pack them into about a quarter of the rows to reduce shuffle cost.

    The climate values for a room and time become columns of the row whose ``lead`` is the motion
    sensor. Every other sensor gets a separate row with itself as ``lead``.
    """
    sensor, value = col("sensor"), col("value")
    is_climate = sensor.isin(*CLIMATE_SENSORS)
    return (
        filter_valid_readings(readings, sensors)
        .groupBy(
            *ROOM_TIME_KEY, when(is_climate, "pir").otherwise(sensor).alias("lead")
        )
        .agg(
            F.max(when(~is_climate, value)).alias("lead_value"),
            *[
                F.max(when(sensor == name, value)).alias(name)
                for name in CLIMATE_SENSORS
            ],
        )
    )


def unpack_readings(packed_df: DataFrame) -> DataFrame:
    """Unpivot packed readings into ``sensor`` and ``value`` rows without a shuffle."""
    climate_args = [arg for name in CLIMATE_SENSORS for arg in (lit(name), name)]
    stack_expr = stack(lit(len(SENSORS)), "lead", "lead_value", *climate_args).alias(
        "sensor", "value"
    )
    unpacked_df = packed_df.select("*", stack_expr).drop("lead_value", *CLIMATE_SENSORS)
    return unpacked_df.filter(col("value").isNotNull())


def to_sparse_wide_rows(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Convert each valid reading to a wide row with only its own sensor's column populated."""
    sensor_values = [
        when(col("sensor") == sensor, col("value")).alias(SENSOR_COLUMNS[sensor])
        for sensor in sensors
    ]
    return filter_valid_readings(readings, sensors).select(
        *ROOM_TIME_KEY, *sensor_values
    )


def fuse_moments(parts: DataFrame) -> DataFrame:
    """Merge sparse wide rows into one per room and time, taking the maximum of each column."""
    aggregates = [
        F.max(name).alias(name) for name in parts.columns if name not in ROOM_TIME_KEY
    ]
    return parts.groupBy(*ROOM_TIME_KEY).agg(*aggregates)


def pivot_readings(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Pivot to one row per room and time, with a column per sensor (null if it has no value)."""
    return fuse_moments(to_sparse_wide_rows(readings, sensors))


def aggregate_by_room_minute(wide_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by room and ``time`` truncated to the minute. Each group has at most 60 rows."""
    return wide_df.groupBy("room", period_start("time", MINUTE).alias("time")).agg(
        *aggregates
    )
