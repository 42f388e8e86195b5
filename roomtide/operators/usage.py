"""Occupancy and utilisation metrics for rooms, floors and buildings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    last,
    lit,
    min_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from roomtide.functions.clock import (
    MINUTE,
    period_start,
    second_bitmask,
    utc_date,
    utc_hour,
    utc_weekday,
)
from roomtide.functions.occupancy import is_motion
from roomtide.operators.readings import filter_valid_readings, pivot_readings
from roomtide.operators.slices import aggregate_runs, assign_overlapping_buckets
from roomtide.schema import FEATURE_STEMS, SAMPLING_SECONDS

# Minimum illuminance at which a room's lights are considered on.
LIT_THRESHOLD_LUX = 100.0


def sessionize_occupancy(
    readings_df: DataFrame, max_gap_seconds: int = 120
) -> DataFrame:
    """Group motion readings at most ``max_gap_seconds`` apart into sessions with their peak CO2."""
    second = col("second")
    has_motion = col("motion")

    def find_adjacent_motion(order_col: Column) -> Column:
        window = Window.partitionBy("slice_no", "room").orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(when(has_motion, second), True).over(preceding_window)

    def is_within_gap(start_col: str, end_col: str) -> Column:
        return coalesce(col(end_col) - col(start_col) <= max_gap_seconds, lit(False))

    filtered_df = readings_df.filter((col("sensor") == "co2") | is_motion("value"))
    session_events_df = (
        assign_overlapping_buckets(
            pivot_readings(filtered_df, ["pir", "co2"]),
            max_gap_seconds,
            max_gap_seconds,
        )
        .withColumn("motion", col("pir_value").isNotNull())
        .withColumn("after", find_adjacent_motion(second.desc()))
        .withColumn("before", find_adjacent_motion(second))
        .filter(col("owned") & (has_motion | is_within_gap("before", "after")))
        .withColumns(
            {
                "opens": ~is_within_gap("before", "second"),
                "closes": ~is_within_gap("second", "after"),
                "readings": has_motion.cast("int"),
                "peak": col("co2_value"),
            }
        )
    )
    span_seconds = unix_seconds("run_end") - unix_seconds("run_start")
    return aggregate_runs(session_events_df, ["room"]).select(
        "room",
        col("run_start").alias("session_start"),
        col("run_end").alias("session_end"),
        col("readings").alias("motion_readings"),
        (span_seconds + SAMPLING_SECONDS["pir"]).alias("duration_seconds"),
        col("peak").alias("peak_co2"),
    )


def compute_weekly_profile(readings_df: DataFrame) -> DataFrame:
    """Compute occupancy and mean climate readings by room, UTC weekday and hour over all weeks."""
    return (
        pivot_readings(readings_df)
        .withColumns(
            {"day_of_week": utc_weekday("time"), "hour_of_day": utc_hour("time")}
        )
        .groupBy("room", "day_of_week", "hour_of_day")
        .agg(
            count_distinct(utc_date("time")).alias("day_count"),
            count("pir_value").alias("pir_readings"),
            avg(is_motion().cast("int")).alias("occupied_share"),
            *[
                avg(feature).alias(f"{stem}_mean")
                for feature, stem in FEATURE_STEMS.items()
            ],
        )
    )


def _compute_minute_occupancy(readings_df: DataFrame) -> DataFrame:
    """Compute an ``occupied`` flag for each room and minute with a valid PIR reading."""
    return (
        filter_valid_readings(readings_df, ["pir"])
        .groupBy("room", period_start("time", MINUTE).alias("minute"))
        .agg(bool_or(is_motion("value")).alias("occupied"))
    )


def floor_utilisation(readings_df: DataFrame, rooms_df: DataFrame) -> DataFrame:
    """Roll up the occupied fraction of observed minutes by floor, building and overall.

    Only rooms present in ``rooms_df`` are included.
    """
    scope = (
        when(grouping("building") == 1, "all")
        .when(grouping("floor_no") == 1, "building")
        .otherwise("floor")
    )
    metrics = {
        "observed_rooms": count("*"),
        "observed_minutes": F.sum("observed"),
        "occupied_minutes": F.sum("occupied"),
        "utilisation": F.sum("occupied") / F.sum("observed"),
    }
    return (
        _compute_minute_occupancy(readings_df)
        .groupBy("room")
        .agg(count("*").alias("observed"), count_if("occupied").alias("occupied"))
        .join(rooms_df, "room")
        .rollup("building", "floor_no")
        .agg(
            scope.alias("scope"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("scope", "building", "floor_no", *metrics)
    )


def compute_peak_concurrency(readings_df: DataFrame, rooms_df: DataFrame) -> DataFrame:
    """Find the earliest minute with the most occupied rooms for each building and day."""
    minute_stats = struct(
        col("minute").alias("peak_minute"), "occupied_rooms", "observed_rooms"
    )
    return (
        _compute_minute_occupancy(readings_df)
        .join(rooms_df, "room")
        .groupBy("building", "minute")
        .agg(
            count_if("occupied").alias("occupied_rooms"),
            count("*").alias("observed_rooms"),
        )
        .groupBy("building", utc_date("minute").alias("reading_day"))
        .agg(
            min_by(minute_stats, struct(-col("occupied_rooms"), "minute")).alias("peak")
        )
        .select("building", "reading_day", "peak.*")
    )


def lit_empty_minutes(
    readings_df: DataFrame, threshold_lux: float = LIT_THRESHOLD_LUX
) -> DataFrame:
    """Count minutes with no motion and light never below ``threshold_lux``, per room and day.

    Light readings within the same second are deduplicated to their maximum. Encoding each minute's
    seconds as a bitmask does this map-side, so per-minute aggregates are shuffled, not readings.
    """
    sensor = col("sensor")
    light_bit = when(sensor == "light", second_bitmask("time"))
    is_empty = ~col("occupied")
    is_lit_and_empty = is_empty & (col("bright_seconds") == col("light_seconds"))
    return (
        filter_valid_readings(readings_df, ["pir", "light"])
        .groupBy("room", period_start("time", MINUTE).alias("minute"))
        .agg(
            bool_or(when(sensor == "pir", is_motion("value"))).alias("occupied"),
            bit_or(light_bit).alias("light_seconds"),
            bit_or(when(col("value") >= threshold_lux, light_bit)).alias(
                "bright_seconds"
            ),
        )
        .dropna(subset=["occupied", "light_seconds"])
        .groupBy("room", utc_date("minute").alias("reading_day"))
        .agg(
            count("*").alias("observed_minutes"),
            count_if(is_empty).alias("empty_minutes"),
            count_if(is_lit_and_empty).alias("lit_empty_minutes"),
        )
        .withColumn("waste_share", try_divide("lit_empty_minutes", "empty_minutes"))
    )
