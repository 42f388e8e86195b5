"""Ordered operations on groups too large for one task.

A window partitioned only by room would put that room's history into a single task. Here each group
is split into buckets by ranges of its sort key. The expensive work runs per bucket, and context
from other buckets comes from either a few overlapping rows or a one-row summary per bucket.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    asc,
    bit_or,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    getbit,
    greatest,
    inline,
    lag,
    last,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from roomtide.functions.clock import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    second_bitmask,
)
from roomtide.operators.readings import pack_readings, unpack_readings
from roomtide.session import parallelism, estimate_partition_count
from roomtide.sources.storage import TempTables, materialize

# Timestamps are whole seconds, so a bucket of a deduplicated series has at most this many rows.
BUCKET_SECONDS = 6 * HOUR
BUCKETS_PER_TASK = 4
# Identifies a series in the output of ``bucket_series``. Including ``lead`` avoids another shuffle.
BUCKETED_SERIES_KEYS = ("room", "lead", "sensor")


def time_bucket(time: Column | str = "time") -> Column:
    return period_index(time, BUCKET_SECONDS).alias("slice_no")


def assign_overlapping_buckets(
    rows: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add ``second`` and ``slice_no``, copying rows near a boundary into the adjacent bucket.

    For every row marked ``owned``, its bucket then contains all rows up to ``look_back`` seconds
    before it and ``look_ahead`` seconds after it. The copies are not ``owned``.
    """
    second = col("second")
    first_bucket = floor((second - look_ahead) / BUCKET_SECONDS)
    last_bucket = floor((second + look_back) / BUCKET_SECONDS)
    return (
        rows.withColumn("second", unix_seconds("time"))
        .withColumn("slice_no", explode(sequence(first_bucket, last_bucket)))
        .withColumn("owned", col("slice_no") == floor(second / BUCKET_SECONDS))
    )


def bucket_series(
    readings: DataFrame, sensors: Sequence[str] | None = None, **overlap: int
) -> DataFrame:
    """Assign deduplicated readings to overlapping buckets, unpacking only after the shuffle."""
    packed_df = assign_overlapping_buckets(pack_readings(readings, sensors), **overlap)
    return unpack_readings(
        packed_df.repartition(
            estimate_partition_count(readings), "room", "lead", "slice_no"
        )
    )


def bucket_window(*keys: str) -> WindowSpec:
    """Return a time-ordered window per group and bucket from ``assign_overlapping_buckets``."""
    return Window.partitionBy("slice_no", *keys).orderBy("second")


def assign_quantile_buckets(
    rows: DataFrame, column: str, population: DataFrame | None = None
) -> DataFrame:
    """Add ``slice_no``, an equal-frequency bucket number that increases with ``column``.

    The boundaries are approximate quantiles of ``population``, which defaults to ``rows``. They
    only balance the load and do not affect results.
    """
    num_buckets = BUCKETS_PER_TASK * parallelism(rows.sparkSession)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = (rows if population is None else population).approxQuantile(
        column, probabilities, 0.5 / num_buckets
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="slice_no").transform(
        rows
    )


def assign_range_buckets(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition evenly by ``order_by``, of any type, adding the partition ID as ``slice_no``.

    The boundaries are sampled, so materialize the result before reading it more than once.
    """
    partitioned_df = rows.repartitionByRange(parallelism(rows.sparkSession), *order_by)
    return partitioned_df.withColumn("slice_no", spark_partition_id())


def add_running_totals(
    bucketed_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count_cols: Sequence[str],
    descending=False,
) -> DataFrame:
    """Add an inclusive ``running_<col>`` and a ``total_<col>`` per group for each count column.

    ``bucketed_df`` must have one row per non-null ``keys`` and ``order_by``, and a ``slice_no``
    that increases with ``order_by``.
    """
    direction = desc if descending else asc
    cross_bucket_window = Window.partitionBy(*keys).orderBy(direction("slice_no"))
    preceding_window = cross_bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = cross_bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "slice_no")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
        .select(
            *keys,
            "slice_no",
            *[
                zeroifnull(F.sum(c).over(preceding_window)).alias(f"running_{c}")
                for c in count_cols
            ],
            *[F.sum(c).over(full_window).alias(f"total_{c}") for c in count_cols],
        )
    )
    ordered_window = Window.partitionBy(*keys, "slice_no").orderBy(direction(order_by))
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return bucketed_df.join(offsets_df, [*keys, "slice_no"]).withColumns(
        {
            f"running_{c}": col(f"running_{c}") + F.sum(c).over(running_window)
            for c in count_cols
        }
    )


def add_row_index(rows: DataFrame, name: str, *order_by: Column | str) -> DataFrame:
    """Materialize ``rows`` with a 0-based index column ``name``. ``order_by`` must have no ties."""
    with TempTables(rows.sparkSession, name) as temp_tables:
        keyed_df = rows.withColumns({"turn": struct(*order_by), "rows": lit(1)})
        ranked_df = add_running_totals(
            temp_tables.add(assign_range_buckets(keyed_df, ["turn"])),
            [],
            "turn",
            ["rows"],
        )
        row_index = (col("running_rows") - 1).cast("int").alias(name)
        return materialize(ranked_df.select(*rows.columns, row_index), name)


def compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Compute the exact ``median``, the ceil(n/2)-th smallest value, for groups of any size."""
    counts_df = (
        rows.dropna(subset=column).groupBy(struct(*keys).alias("group"), column).count()
    )
    bucketed_df = materialize(
        assign_range_buckets(counts_df, ["group", column]), "medians"
    )
    return (
        add_running_totals(bucketed_df, ["group"], column, ["count"])
        .filter(2 * col("running_count") >= col("total_count"))
        .groupBy("group")
        .agg(F.min(column).alias("median"))
        .select("group.*", "median")
    )


def preceding_max(
    bucketed_df: DataFrame, keys: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Add ``preceding_max``: the maximum of ``column`` over the group's preceding rows, or null."""

    def max_over_preceding(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    prior_bucket_max_df = (
        bucketed_df.groupBy(*keys, "slice_no")
        .agg(F.max(column).alias(column))
        .select(
            *keys, "slice_no", max_over_preceding(keys, "slice_no").alias("carried")
        )
    )
    return (
        bucketed_df.withColumn(
            "preceding_max", max_over_preceding([*keys, "slice_no"], order_by)
        )
        .join(prior_bucket_max_df, [*keys, "slice_no"])
        .withColumn("preceding_max", greatest("preceding_max", "carried"))
        .drop("carried")
    )


def compute_time_steps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each group's consecutive distinct timestamps as ``from_second`` and ``to_second``.

    Each minute's timestamps are shuffled as a single bitmask, which also deduplicates them.
    """
    start = unix_seconds("minute")
    seconds = F.filter(
        sequence(start, start + MINUTE - 1), lambda _, i: getbit("bits", i) == 1
    )
    by_bucket = (
        rows.groupBy(*keys, period_start("time", MINUTE).alias("minute"))
        .agg(bit_or(second_bitmask("time")).alias("bits"))
        .select("*", time_bucket("minute"))
        .repartition(parallelism(rows.sparkSession), *keys, "slice_no")
        .withColumn("seconds", seconds)
        .groupBy(*keys, "slice_no")
    )

    sorted_seconds_df = by_bucket.agg(
        flatten(sort_array(collect_list("seconds"))).alias("seconds")
    )
    num_steps = size("seconds") - 1
    pairs = arrays_zip(
        F.slice("seconds", 1, num_steps).alias("from_second"),
        F.slice("seconds", 2, num_steps).alias("to_second"),
    )
    within_bucket_df = sorted_seconds_df.select(*keys, inline(pairs))

    first_second = F.min(array_min("seconds"))
    last_second = F.max(array_max("seconds"))
    bounds_df = by_bucket.agg(
        first_second.alias("to_second"), last_second.alias("last_second")
    )
    previous_end = lag("last_second").over(
        Window.partitionBy(*keys).orderBy("slice_no")
    )
    cross_bucket_df = bounds_df.select(
        *keys, previous_end.alias("from_second"), "to_second"
    )
    return within_bucket_df.unionByName(
        cross_bucket_df.filter(col("from_second").isNotNull())
    )


def aggregate_runs(
    run_rows_df: DataFrame, keys: Sequence[str], min_readings: int = 1
) -> DataFrame:
    """Aggregate each run of rows to ``run_start``, ``run_end``, ``readings`` and ``peak``.

    ``run_rows_df`` holds the ``owned`` rows that belong to a run, with ``opens`` and ``closes``
    flagging its first and last row. ``readings`` is aggregated by sum and ``peak`` by max. A run
    may span any number of buckets; only such runs, at most two segments per bucket, are merged in
    a group-wide window.
    """

    def forward_fill(start: Column | str, window: WindowSpec) -> Column:
        return last(start, True).over(window.rowsBetween(Window.unboundedPreceding, 0))

    aggregates = (F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
    start_time = when(col("opens"), col("time"))
    is_complete_run = col("run_start").isNotNull() & col("closes")
    segments_df = (
        run_rows_df.withColumn(
            "run_start", forward_fill(start_time, bucket_window(*keys))
        )
        .groupBy(*keys, "slice_no", "run_start")
        .agg(
            F.max("time").alias("run_end"),
            bool_or("closes").alias("closes"),
            *aggregates,
        )
        .filter(~is_complete_run | (col("readings") >= min_readings))
        .withColumn("whole_run", when(is_complete_run, col("run_start")))
    )
    cross_bucket_window = Window.partitionBy(*keys, "whole_run").orderBy("run_end")
    return (
        segments_df.withColumn(
            "run_start", forward_fill("run_start", cross_bucket_window)
        )
        .groupBy(*keys, "whole_run", "run_start")
        .agg(F.max("run_end").alias("run_end"), *aggregates)
        .filter(col("readings") >= min_readings)
        .drop("whole_run")
    )
