"""Data quality checks for each series (one sensor in one room)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from roomtide.functions.numbers import is_finite
from roomtide.functions.occupancy import sampling_seconds
from roomtide.operators.readings import (
    deduplicate_readings,
    filter_keyed_readings,
    filter_valid_readings,
)
from roomtide.operators.slices import (
    BUCKETED_SERIES_KEYS,
    aggregate_runs,
    compute_time_steps,
    bucket_window,
    bucket_series,
)
from roomtide.schema import CLIMATE_SENSORS, SENSORS, SERIES
from roomtide.sources.storage import materialize


def find_sampling_gaps(readings: DataFrame, max_gap_periods: int = 3) -> DataFrame:
    """Find gaps longer than ``max_gap_periods`` sampling periods in the series of known sensors."""
    gap_seconds = col("to_second") - col("from_second")
    return (
        compute_time_steps(filter_valid_readings(readings, SENSORS), SERIES)
        .filter(gap_seconds > max_gap_periods * sampling_seconds())
        .select(
            *SERIES,
            timestamp_seconds("from_second").alias("gap_start"),
            timestamp_seconds("to_second").alias("gap_end"),
            gap_seconds.alias("gap_seconds"),
            (ceil(gap_seconds / sampling_seconds()) - 1).alias("missed_readings"),
        )
    )


def sampling_cadence(readings: DataFrame) -> DataFrame:
    """Find each series' most common interval and count deviations from the documented period."""
    seconds = col("seconds")
    steps = col("steps")
    expected = sampling_seconds()
    return (
        compute_time_steps(filter_keyed_readings(readings), SERIES)
        .groupBy(*SERIES, (col("to_second") - col("from_second")).alias("seconds"))
        .agg(count("*").alias("steps"))
        .groupBy(*SERIES)
        .agg(
            F.sum(steps).alias("step_count"),
            max_by(seconds, struct(steps, -seconds)).alias("usual_seconds"),
            (F.max(steps) / F.sum(steps)).alias("usual_share"),
            expected.alias("expected_seconds"),
            F.sum(steps * (seconds < expected).cast("int")).alias("short_steps"),
            F.sum(steps * (seconds > expected).cast("int")).alias("long_steps"),
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 24, max_gap: int = 60
) -> DataFrame:
    """Find runs of consecutive identical climate readings at most ``max_gap`` seconds apart."""
    series_window = bucket_window(*BUCKETED_SERIES_KEYS)

    def is_run_boundary(offset_fn: Callable[[str], Column]) -> Column:
        within_gap = (
            F.abs(offset_fn("second").over(series_window) - col("second")) <= max_gap
        )
        same_value = offset_fn("value").over(series_window) == col("value")
        return ~coalesce(within_gap & same_value, lit(False))

    run_rows_df = (
        bucket_series(readings, CLIMATE_SENSORS, look_back=max_gap, look_ahead=max_gap)
        .withColumns({"opens": is_run_boundary(lag), "closes": is_run_boundary(lead)})
        .withColumns({"readings": lit(1), "peak": col("value")})
        .filter("owned")
    )
    if min_readings > 1:
        run_rows_df = run_rows_df.filter(~(col("opens") & col("closes")))
    return aggregate_runs(run_rows_df, BUCKETED_SERIES_KEYS, min_readings).select(
        *SERIES, "run_start", "run_end", col("peak").alias("value"), "readings"
    )


def outliers(readings: DataFrame, limit: float = 6.0) -> DataFrame:
    """Return climate readings more than ``limit`` standard deviations from their series mean."""
    deduplicated_df = deduplicate_readings(readings, CLIMATE_SENSORS)
    stats_df = deduplicated_df.groupBy(*SERIES).agg(
        avg("value").alias("mean"),
        when(F.min("value") < F.max("value"), stddev_samp("value")).alias("deviation"),
    )
    z_score = try_divide(col("value") - col("mean"), "deviation")
    # Materialize the statistics so Spark can broadcast them if small, or else split skewed series.
    return (
        deduplicated_df.join(materialize(stats_df, "series-spread"), list(SERIES))
        .select(*SERIES, "time", "value", z_score.alias("z_score"))
        .filter(F.abs("z_score") > limit)
    )


def series_coverage(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the status of every series expected from ``rooms`` or present in ``readings``."""
    valid_time = when(is_finite("value"), col("time"))
    observed_df = (
        readings.filter(col("room").isNotNull())
        .groupBy(*SERIES)
        .agg(
            count("*").alias("row_count"),
            count(valid_time).alias("valid_rows"),
            F.max(valid_time).alias("last_time"),
        )
    )
    expected_df = rooms.select("room", explode(lit(list(SENSORS))).alias("sensor"))
    status = (
        when(col("listed").isNull(), "unlisted_room")
        .when(~col("sensor").isin(*SENSORS), "other_sensor")
        .when(col("valid_rows") == 0, "silent")
        .otherwise("ok")
    )
    return (
        observed_df.join(expected_df, list(SERIES), "full")
        .join(rooms.select("room", lit(True).alias("listed")), "room", "left")
        .fillna(0, ["row_count", "valid_rows"])
        .select(*SERIES, "row_count", "valid_rows", "last_time", status.alias("status"))
    )
