"""Data profiling: missing values, value distributions and class balance.

Each profile covers all of its columns in the same pass over the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.clock import utc_month
from roomtide.functions.numbers import finite_or_null, is_finite
from roomtide.functions.occupancy import is_binary
from roomtide.operators.readings import filter_keyed_readings
from roomtide.schema import FEATURE_STEMS, MEASUREMENTS, ROOM_TIME_KEY

# A quantile's rank error is at most the group's value count divided by this number.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8% beyond.
THETA_SKETCH_LG_K = 14


def missing_value_conditions(df: DataFrame) -> dict[str, Column]:
    """Map each column to a predicate for null or empty strings. NaN does not count as missing."""
    return {
        name: isnull(name) | (col(name) == "") if dtype == "string" else isnull(name)
        for name, dtype in df.dtypes
    }


def null_profile(df: DataFrame) -> DataFrame:
    """Return missing-value and NaN counts, with one row per column that has either."""
    is_missing = missing_value_conditions(df)

    def profile_column(name: str, dtype: str) -> Column:
        is_nan = isnan(name) if dtype in ("double", "float") else lit(False)
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("column_type"),
            count_if(is_missing[name]).alias("null_count"),
            try_divide(count_if(is_missing[name]), F.count("*")).alias("null_share"),
            count_if(is_nan).alias("nan_count"),
        )

    profile_df = _aggregate_per_column(
        df, [profile_column(name, dtype) for name, dtype in df.dtypes]
    )
    return profile_df.filter((col("null_count") > 0) | (col("nan_count") > 0))


def summary_statistics(
    df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max of each column's finite values."""
    column_stats = [
        struct(lit(name).alias("column_name"), *_summary_aggregates(name))
        for name in columns
    ]
    return _aggregate_per_column(df, column_stats)


def profile_by_label(
    labelled_df: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return each column's null and NaN counts and summary statistics, overall and per label."""
    count = F.count("*")
    total = labelled_df.agg(F.count("*")).scalar()
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count.alias("row_count"),
            try_divide(count, total).alias("share"),
            count_if(isnull(name)).alias("null_count"),
            count_if(isnan(name)).alias("nan_count"),
            *_summary_aggregates(name),
        )
        for name in columns
    ]
    by_label_df = labelled_df.groupBy("label").agg(
        array(*column_stats).alias("columns")
    )
    by_label_df = by_label_df.select(
        lit("label").alias("scope"), "label", inline("columns")
    )
    overall_df = _aggregate_per_column(labelled_df, column_stats).withColumn(
        "scope", lit("all")
    )
    return by_label_df.unionByName(overall_df, allowMissingColumns=True)


def _summary_aggregates(name: str) -> list[Column]:
    value = finite_or_null(name)
    return [
        F.count(value).alias("value_count"),
        avg(value).alias("mean_value"),
        stddev_samp(value).alias("stddev_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _aggregate_per_column(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    return df.agg(array(*aggregates).alias("columns")).select(inline("columns"))


def _fraction_of_total(df: DataFrame) -> Column:
    """Return a group's fraction of all rows. Counting a Parquet table reads none of its columns."""
    return (col("row_count") / df.agg(F.count("*")).scalar()).alias("share")


def compute_value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return the frequency of each distinct value, treating null and NaN as separate values."""
    counts_df = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts_df.select("*", _fraction_of_total(df))


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return each label's row count, share and room count, and whether it is a binary label."""
    counts_df = labelled_df.groupBy("label").agg(
        F.count("*").alias("row_count"), count_distinct("room").alias("rooms")
    )
    return counts_df.select(
        "label",
        "row_count",
        _fraction_of_total(labelled_df),
        "rooms",
        is_binary().alias("trainable"),
    )


def class_feature_means(labelled_df: DataFrame) -> DataFrame:
    """Return feature means per label. Unusually strong class separation suggests target leakage."""
    means = [
        avg(finite_or_null(f)).alias(f"mean_{stem}")
        for f, stem in FEATURE_STEMS.items()
    ]
    return labelled_df.groupBy("label").agg(F.count("*").alias("row_count"), *means)


def readings_overview(readings: DataFrame) -> DataFrame:
    """Return row, room and sensor counts and time range, per sensor and overall (null sensor)."""
    series_df = readings.groupBy("sensor", "room").agg(
        F.count("*").alias("readings"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    count_with_room = when(col("room").isNotNull(), col("readings"))
    aggregates = (
        zeroifnull(F.sum("readings")).alias("row_count"),
        zeroifnull(F.sum(count_with_room)).alias("rows_with_room"),
        count_distinct("room").alias("rooms"),
        count_distinct("sensor").alias("sensors"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    by_sensor_df = series_df.groupBy("sensor").agg(*aggregates)
    return by_sensor_df.unionByName(
        series_df.agg(*aggregates), allowMissingColumns=True
    )


def estimate_reading_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return approximate quantiles per series, and per sensor across all rooms (null room)."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        readings.filter(col("room").isNotNull() & is_finite("value"))
        .groupingSets([["sensor", "room"], ["sensor"]], "sensor", "room")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select("sensor", "room", "value_count", inline(arrays_zip("pct", "estimate")))
        .select("sensor", "room", "pct", "value_count", "estimate")
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate each sensor's distinct rooms and room-time keys, per month and overall (null month).

    Theta sketches are unaffected by ordering or duplicates, and the monthly sketches merge into
    the overall one without rescanning the rows.
    """
    hashed_keys = {"rooms": xxhash64("room"), "moments": xxhash64(*ROOM_TIME_KEY)}
    monthly_df = (
        filter_keyed_readings(readings)
        .groupBy("sensor", utc_month("time").alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                theta_sketch_agg(key, THETA_SKETCH_LG_K).alias(n)
                for n, key in hashed_keys.items()
            ],
        )
    )
    merged = {name: theta_union_agg(name, THETA_SKETCH_LG_K) for name in hashed_keys}
    keys = ["sensor", "month_start"]
    return monthly_df.groupingSets([keys, ["sensor"]], *keys).agg(
        F.sum("row_count").alias("row_count"),
        *[
            theta_sketch_estimate(sketch).alias(f"{n}_estimate")
            for n, sketch in merged.items()
        ],
    )


def summarize_loaded_series(readings: DataFrame) -> DataFrame:
    """Summarize the loaded files and readings per room and sensor. Requires ``file_path``."""
    finite_value = finite_or_null("value")
    return readings.groupBy("room", "sensor").agg(
        count_distinct("file_path").alias("files"),
        F.count("*").alias("readings"),
        count_if(col("time").isNull()).alias("null_times"),
        F.count(finite_value).alias("finite_values"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        avg(finite_value).alias("mean_value"),
    )
