"""Correlations between sensors in a room, between motion and subsequent CO2, and between rooms."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from roomtide.functions.clock import MINUTE
from roomtide.functions.numbers import (
    correlation_from_moments,
    finite_or_null,
    lower_median,
    pearson,
)
from roomtide.functions.occupancy import has_room, is_motion
from roomtide.operators.components import connected_components
from roomtide.operators.pairs import compute_partial_pair_stats
from roomtide.operators.readings import aggregate_by_room_minute, pivot_readings
from roomtide.operators.slices import bucket_window, assign_overlapping_buckets
from roomtide.schema import MEASUREMENTS
from roomtide.sources.storage import materialize

# A series of temperature changes is treated as constant if its range does not exceed this value.
MIN_VALUE_RANGE = 1e-6
# Partial aggregates needed for a correlation, in addition to the ``shared`` row count:
# each side's min, max and mean, and the centred sums of squares and cross products.
_PARTIAL_STAT_COLUMNS = (
    "low_a",
    "high_a",
    "mean_a",
    "low_b",
    "high_b",
    "mean_b",
    "aa",
    "ab",
    "bb",
)


def _merge_partial_stats(
    partial_stats: DataFrame, keys: Sequence[str], min_range: float = 0.0
) -> DataFrame:
    """Merge ``_PARTIAL_STAT_COLUMNS`` into a ``shared`` row count and ``correlation`` per group.

    Sums stay centred throughout to avoid losing precision on large values with a small spread.
    """
    group_window = Window.partitionBy(*keys)
    row_count = col("shared")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(mean * row_count).over(group_window),
            F.sum(row_count).over(group_window),
        )

    def co_moment(x: str, y: str) -> Column:
        return F.sum(col(x + y) + row_count * col(f"offset_{x}") * col(f"offset_{y}"))

    def is_non_constant(side: str) -> Column:
        low, high = (
            when(row_count > 0, col(f"{bound}_{side}")) for bound in ("low", "high")
        )
        return F.max(high) - F.min(low) > min_range

    correlation = correlation_from_moments(
        co_moment(*"ab"), co_moment(*"aa"), co_moment(*"bb")
    )
    return (
        partial_stats.withColumns(
            {"offset_a": mean_offset("a"), "offset_b": mean_offset("b")}
        )
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("shared"),
            when(is_non_constant("a") & is_non_constant("b"), correlation).alias(
                "correlation"
            ),
        )
    )


def compute_sensor_correlations(wide_df: DataFrame) -> DataFrame:
    """Correlate each pair of measurements per room, using the rows where both are finite.

    Rows are pre-aggregated by null pattern so that all ten pairs share one aggregation.
    """

    def build_pair_stats(col_a: str, col_b: str) -> Column:
        row_count = least(count(col_a), count(col_b))
        stats = {"shared": row_count, "ab": covar_pop(col_a, col_b) * row_count}
        for side, name in (("a", col_a), ("b", col_b)):
            stats[f"column_{side}"] = lit(name)
            stats[f"low_{side}"], stats[f"high_{side}"] = F.min(name), F.max(name)
            stats[f"mean_{side}"], stats[side + side] = (
                avg(name),
                var_pop(name) * row_count,
            )
        return struct(*[stat.alias(name) for name, stat in stats.items()])

    pair_stats = array(
        *[build_pair_stats(a, b) for a, b in combinations(sorted(MEASUREMENTS), 2)]
    )
    partial_stats = (
        wide_df.filter(has_room())
        .select("room", *[finite_or_null(name).alias(name) for name in MEASUREMENTS])
        .groupBy("room", *[isnull(name) for name in MEASUREMENTS])
        .agg(pair_stats.alias("pairs"))
        .select("room", inline("pairs"))
    )
    merged = _merge_partial_stats(partial_stats, ["room", "column_a", "column_b"])
    return merged.withColumnRenamed("shared", "row_count")


def compute_co2_lag_correlations(
    readings: DataFrame, max_lag_minutes: int = 15
) -> DataFrame:
    """Correlate per-minute motion with the median CO2 ``lag_minutes`` later, per room and lag."""
    max_lag_seconds = max_lag_minutes * MINUTE
    minute_stats = aggregate_by_room_minute(
        pivot_readings(readings, ["pir", "co2"]),
        F.max(is_motion().cast("double")).alias("motion"),
        lower_median("co2_value").alias("level"),
    )
    lookahead_window = bucket_window("room").rangeBetween(0, max_lag_seconds)
    co2_sample = when(
        col("level").isNotNull(), struct(col("second").alias("then"), "level")
    )
    lag_minutes = ((col("then") - col("second")) / MINUTE).cast("int")
    return (
        assign_overlapping_buckets(minute_stats, look_ahead=max_lag_seconds)
        .withColumn("levels", collect_list(co2_sample).over(lookahead_window))
        .filter(col("owned") & col("motion").isNotNull())
        .select("room", "second", "motion", inline("levels"))
        .groupBy("room", lag_minutes.alias("lag_minutes"))
        .agg(
            count("*").alias("pair_count"),
            pearson("motion", "level").alias("correlation"),
        )
    )


def temperature_changes(readings: DataFrame) -> DataFrame:
    """Return each room's minute-over-minute ``change`` in median temperature (null after a gap)."""
    minute_medians = aggregate_by_room_minute(
        pivot_readings(readings, ["temperature"]),
        lower_median("temp_value").alias("level"),
    )
    prev_minute_window = bucket_window("room").rangeBetween(-MINUTE, -MINUTE)
    changes = (
        assign_overlapping_buckets(minute_medians, look_back=MINUTE)
        .withColumn("change", col("level") - F.max("level").over(prev_minute_window))
        .filter("owned")
    )
    return materialize(
        changes.select("room", "second", "change"), "temperature-changes"
    )


def compute_room_correlations(
    changes: DataFrame, min_minutes: int = 5, **block_sizes: int
) -> DataFrame:
    """Correlate ``temperature_changes`` for each pair of rooms over their overlapping minutes."""

    def compute_block_stats(a: dict, b: dict, overlap_mask: np.ndarray) -> dict:
        reduce_kwargs = {"axis": 0, "where": overlap_mask}
        stats, centred = {}, {}
        for side, values in (("a", a), ("b", b)):
            change = np.broadcast_to(values["change"], overlap_mask.shape)
            stats[f"low_{side}"] = change.min(initial=np.inf, **reduce_kwargs)
            stats[f"high_{side}"] = change.max(initial=-np.inf, **reduce_kwargs)
            stats[f"mean_{side}"] = change.mean(**reduce_kwargs)
            centred[side] = change - stats[f"mean_{side}"]
        for x, y in ("aa", "ab", "bb"):
            stats[x + y] = (centred[x] * centred[y]).sum(**reduce_kwargs)
        return stats

    minute_changes = changes.dropna().withColumn(
        "minute", floor(col("second") / MINUTE)
    )
    partial_stats = compute_partial_pair_stats(
        minute_changes.drop("second"),
        "minute",
        "room",
        compute_block_stats,
        _PARTIAL_STAT_COLUMNS,
        **block_sizes,
    )
    return (
        _merge_partial_stats(partial_stats, ["member_a", "member_b"], MIN_VALUE_RANGE)
        .toDF("room_a", "room_b", "shared_minutes", "correlation")
        .filter(col("shared_minutes") >= min_minutes)
    )


def climate_zones(changes: DataFrame, min_correlation: float = 0.8) -> DataFrame:
    """Assign each room to a zone: its connected component in the temperature correlation graph."""
    correlated_pairs = compute_room_correlations(changes).filter(
        col("correlation") >= min_correlation
    )
    edges = materialize(correlated_pairs.select("room_a", "room_b"), "room-links")
    endpoints = edges.select(explode(array("room_a", "room_b")).alias("room"))
    room_zones = (
        changes.select("room")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "room"),
            "room",
            "left",
        )
        .select("room", coalesce("root", "room").alias("zone_room"))
    )
    return (
        room_zones.join(
            room_zones.groupBy("zone_room").agg(count("*").alias("zone_size")),
            "zone_room",
        )
        .join(endpoints.groupBy("room").count(), "room", "left")
        .select("room", "zone_room", "zone_size", zeroifnull("count").alias("links"))
    )
