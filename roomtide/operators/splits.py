"""Train/test split operators.

All splits are independent of partitioning and row order. Spark's ``randomSplit`` and ``rand`` are
not, so a task retry after executor loss can assign a row to both sets or neither.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    md5,
    percentile_approx,
    substring,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.occupancy import is_motion
from roomtide.operators.skew import number_duplicates
from roomtide.operators.slices import (
    bucket_window,
    assign_overlapping_buckets,
    add_running_totals,
    time_bucket,
)
from roomtide.schema import ROOM_TIME_KEY, SEED, TRAIN_FRACTION

KEY_BUCKETS = 1000


def split_name(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def side(rows: DataFrame, name: str) -> DataFrame:
    """Filter to the named split and drop the ``split`` column."""
    return rows.filter(col("split") == name).drop("split")


def _hash_to_unit_interval(key_cols: Sequence[Column | str], seed: int) -> Column:
    """Hash the seed and key columns to a deterministic pseudorandom value between 0 and 1."""
    return xxhash64(lit(seed), *key_cols) / 2.0**64 + 0.5


def random_split(
    rows: DataFrame, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``split`` column to any DataFrame. Duplicate rows are assigned independently."""
    random_value = _hash_to_unit_interval([*rows.columns, "copy_no"], seed)
    return number_duplicates(rows).select(
        *rows.columns, split_name(random_value < share).alias("split")
    )


def random_split_in_place(
    parquet_rows: DataFrame, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a random ``split`` column without a shuffle, for rows read directly from Parquet.

    Duplicates are distinguished by file name and row index, so the split is reproducible as long
    as the files are unchanged.
    """
    random_value = _hash_to_unit_interval(
        ["_metadata.file_name", "_metadata.row_index", *parquet_rows.columns], seed
    )
    return parquet_rows.withColumn("split", split_name(random_value < share))


def stable_key_split(rows: DataFrame, share: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``bucket`` and ``split`` from an MD5 of room and epoch second, portable across tools."""
    key = concat_ws("|", "room", unix_seconds("time").cast("string"))
    bucket = conv(substring(md5(key), 1, 8), 16, 10).cast("bigint") % KEY_BUCKETS
    is_train = col("bucket") < round(share * KEY_BUCKETS)
    return rows.withColumn("bucket", bucket.cast("int")).withColumn(
        "split", split_name(is_train)
    )


def compute_time_ranks(rows: DataFrame, time: str = "time") -> DataFrame:
    """Compute each distinct timestamp's ``percent_rank`` as ``time_rank`` without a global sort."""
    timestamped_df = rows.filter(col(time).isNotNull())
    # Keep slice_no non-nullable. Otherwise Spark adds a null filter to one of the two branches
    # that use the counts and computes the aggregation twice.
    bucket_col = zeroifnull(time_bucket(time)).alias("slice_no")
    counts_df = (
        timestamped_df.groupBy(time)
        .agg(count("*").alias("rows"))
        .select("*", bucket_col)
    )
    preceding_count = col("running_rows") - col("rows")
    rank = zeroifnull(try_divide(preceding_count, col("total_rows") - 1))
    return add_running_totals(counts_df, [], time, ["rows"]).select(
        time, rank.alias("time_rank")
    )


def ranked_split(rows: DataFrame, share: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``time_rank`` and ``split`` columns, assigning ranks up to ``share`` to train."""
    ranked_df = rows.join(compute_time_ranks(rows), "time").select(
        *rows.columns, "time_rank"
    )
    return ranked_df.withColumn("split", split_name(col("time_rank") <= share))


def build_time_rank_filters(
    rows: DataFrame, fractions: Sequence[float], time: str = "time"
) -> list[Column]:
    """Build a predicate exactly equivalent to ``time_rank <= fraction`` for each fraction.

    Each compares against a literal timestamp, so it needs no shuffle and allows file skipping.
    """
    micros = unix_micros(time)
    cutoff_exprs = [
        F.max(when(col("time_rank") <= fraction, micros)) for fraction in fractions
    ]
    return [
        col(time) <= timestamp_micros(lit(cutoff_micros).cast("bigint"))
        for cutoff_micros in compute_time_ranks(rows, time).agg(*cutoff_exprs).first()
    ]


def split_chronologically(
    rows: DataFrame, share: float = TRAIN_FRACTION, time: str = "time"
) -> tuple[DataFrame, DataFrame]:
    """Split into the earliest ``share`` of rows and the rest, keeping equal timestamps together."""
    (is_train,) = build_time_rank_filters(rows, [share], time)
    return rows.filter(is_train), rows.filter(~is_train)


def chronological_split(rows: DataFrame, share: float = TRAIN_FRACTION) -> DataFrame:
    """Add the same ``split`` column as ``ranked_split`` without shuffling the input rows."""
    (is_train,) = build_time_rank_filters(rows, [share])
    return rows.withColumn("split", split_name(is_train))


def split_coverage(wide_df: DataFrame) -> DataFrame:
    """Summarise each split's row count, positives, time range, rooms and rooms exclusive to it."""
    is_exclusive = col("splits") == 1
    return (
        wide_df.groupBy("split", "room")
        .agg(
            count("*").alias("rows"),
            count_if(is_motion()).alias("positives"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .withColumn("splits", count("*").over(Window.partitionBy("room")))
        .groupBy("split")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("positives").alias("positives"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            count("room").alias("rooms"),
            count_if(is_exclusive).alias("exclusive_rooms"),
            F.sum(when(is_exclusive, col("rows")).otherwise(0)).alias("exclusive_rows"),
        )
    )


def measure_split_leakage(
    rows: DataFrame, split_cols: Sequence[str], tolerance_seconds: int = 60
) -> DataFrame:
    """Count test rows that have a training row for the same room at the same or a nearby time.

    ``split_cols`` names one split assignment column per method. Room conditions barely change
    within a minute, so these test rows reward memorisation rather than generalisation.
    """
    has_train_rows = col("train_rows") > 0
    # Spark recomputes a sliding frame for every row but evaluates an expanding frame incrementally.
    expanding_window = bucket_window("method", "room").rangeBetween(
        Window.unboundedPreceding, tolerance_seconds
    )
    last_train_second = F.max(when(has_train_rows, col("second"))).over(
        expanding_window
    )
    counts_df = (
        rows.unpivot(list(ROOM_TIME_KEY), list(split_cols), "method", "split")
        .groupBy("method", *ROOM_TIME_KEY)
        .agg(
            *[count_if(col("split") == s).alias(f"{s}_rows") for s in ("train", "test")]
        )
    )

    def count_test_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("test_rows")).otherwise(0))

    return (
        assign_overlapping_buckets(counts_df, tolerance_seconds, tolerance_seconds)
        .withColumn(
            "near_training", last_train_second >= col("second") - tolerance_seconds
        )
        .filter("owned")
        .groupBy("method")
        .agg(
            F.sum("test_rows").alias("test_rows"),
            count_test_rows(has_train_rows).alias("same_second_rows"),
            count_test_rows(col("near_training")).alias("near_rows"),
        )
        .withColumn("near_share", try_divide("near_rows", "test_rows"))
    )


def estimate_split_cutoff(
    rows: DataFrame, share: float = TRAIN_FRACTION, accuracy=10_000
) -> DataFrame:
    """Return the approximate ``share`` quantile as ``cut_time``, with exact train/test counts.

    Rows with a null timestamp are ignored.
    """
    timestamped_df = rows.filter(col("time").isNotNull())
    (cutoff_micros,) = timestamped_df.agg(
        unix_micros(percentile_approx("time", share, accuracy))
    ).first()
    cutoff = timestamp_micros(lit(cutoff_micros).cast("bigint"))
    return timestamped_df.agg(
        count("*").alias("total_rows"),
        cutoff.alias("cut_time"),
        count_if(col("time") <= cutoff).alias("train_rows"),
        count_if(col("time") > cutoff).alias("test_rows"),
    )
