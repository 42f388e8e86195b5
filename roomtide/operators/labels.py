"""Derive occupancy labels from motion readings for wide rows and messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lead,
    least,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from roomtide.functions.clock import period_index
from roomtide.functions.numbers import all_finite
from roomtide.functions.occupancy import has_room, is_motion_count, occupancy_label
from roomtide.operators.readings import filter_keyed_readings
from roomtide.operators.slices import bucket_window, assign_overlapping_buckets
from roomtide.schema import FEATURES, LABELLED_COLUMNS, ROOM_TIME_KEY, SAMPLING_SECONDS

# A motion reading is a valid label for its room for one sampling period.
LABEL_VALIDITY_SECONDS = SAMPLING_SECONDS["pir"]


def label_rows(wide_df: DataFrame) -> DataFrame:
    """Replace the motion reading with its occupancy label. No rows are dropped."""
    return wide_df.withColumn("label", occupancy_label()).select(*LABELLED_COLUMNS)


def prepare_training_rows(wide_df: DataFrame) -> DataFrame:
    """Return labelled rows that have a room, a valid motion count and four finite features."""
    return label_rows(
        wide_df.filter(has_room() & is_motion_count() & all_finite(FEATURES))
    )


def prepare_scoring_rows(wide_df: DataFrame) -> DataFrame:
    """Return rows with a room and four finite features. Only valid motion counts yield a label."""
    cleaned_df = wide_df.withColumn(
        "pir_value", when(is_motion_count(), col("pir_value"))
    )
    return label_rows(cleaned_df.filter(has_room() & all_finite(FEATURES)))


def extract_motion_labels(readings: DataFrame) -> DataFrame:
    """Return the room, time and label of each valid motion count.

    Does not deduplicate, so it also works on streaming DataFrames.
    """
    motion_readings = filter_keyed_readings(readings, ["pir"]).filter(
        is_motion_count("value")
    )
    return motion_readings.select(
        *ROOM_TIME_KEY, occupancy_label("value").alias("label")
    )


def greatest_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by room and time. A key is occupied if any of its labels is."""
    return labels.groupBy(*ROOM_TIME_KEY).agg(F.max("label").alias("label"))


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``pir_time`` and ``label`` from the room's latest motion reading that is still valid.

    ``labels`` must have one row per room and time. Labels become disjoint validity intervals that
    each overlap at most two 10-second bins, so the range join can run as an equi-join on the bin
    and matches at most one interval per row.
    """
    second = col("second")
    next_reading_second = lead(second).over(bucket_window("room"))
    time_bins = sequence(
        floor(second / LABEL_VALIDITY_SECONDS),
        floor(col("until") / LABEL_VALIDITY_SECONDS),
    )
    intervals = (
        assign_overlapping_buckets(labels, look_ahead=LABEL_VALIDITY_SECONDS)
        .withColumn(
            "until", least(next_reading_second, second + LABEL_VALIDITY_SECONDS) - 1
        )
        .filter("owned")
        .select(col("room").alias("pir_room"), "second", "until", "label")
        .withColumn("tick", explode(time_bins))
    )
    join_condition = (
        (col("room") == col("pir_room"))
        & (period_index("time", LABEL_VALIDITY_SECONDS) == col("tick"))
        & unix_seconds("time").between(second, col("until"))
    )
    pir_time = timestamp_seconds(second).alias("pir_time")
    return df.join(intervals, join_condition, "left").select(
        *df.columns, pir_time, "label"
    )
