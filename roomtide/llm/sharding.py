"""Split a corpus into shuffled shards, stratified by source.

The rows of each source are shuffled by a seeded hash and spaced evenly over the interval 0 to 1.
Sorting all rows by that fractional rank interleaves the sources proportionally, so any contiguous
range, including every shard and every shard prefix, matches the corpus's source distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from roomtide.llm.rows import uniform, unwrap_rows, wrap_rows
from roomtide.llm.tasks import workspace
from roomtide.operators.slices import (
    BUCKETS_PER_TASK,
    assign_range_buckets,
    add_running_totals,
)
from roomtide.session import parallelism
from roomtide.sources.storage import materialize


def assign_shards(
    rows: DataFrame,
    shard_count: int,
    source_column: str = "source",
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both zero-based and consecutive.

    Shard sizes differ by at most one row; with fewer rows than shards, some shards are empty.
    Existing columns with the same names are replaced. A null source is treated as its own source,
    and nulls in ``shuffle_by`` are hashed like other values. Rows with the same source and
    ``shuffle_by`` values get distinct slots but may swap positions between runs; otherwise the
    result is deterministic for a given seed. Empty input returns an empty DataFrame.

    Both sorts run on keys only, in evenly sized range buckets, so a skewed source is spread over
    many tasks.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")
    indexed_df = wrap_rows(
        rows,
        source=struct(col(source_column).alias("name")),
        draw=xxhash64(lit(seed), *shuffle_by),
        row_no=monotonically_increasing_id(),
    )
    indexed_df = materialize(indexed_df, "shards")
    with workspace(rows.sparkSession, "shards") as scratch:
        sort_keys_df = indexed_df.select(
            "source", struct("draw", "row_no").alias("turn")
        )
        bucketed_df = scratch.add(
            assign_range_buckets(sort_keys_df, ["source", "turn"])
        )
        ranked_df = scratch.add(_fractional_ranks(bucketed_df, seed))
        slots_df = materialize(_split_into_shards(ranked_df, shard_count), "shards")
    return unwrap_rows(
        indexed_df.join(slots_df, "row_no"), shard=col("shard"), slot=col("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading the files under ``shard=<n>`` in filename order returns the rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _fractional_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Compute each row's fractional rank within its source.

    Each source gets a seeded offset; otherwise all single-row sources would go to the middle shard.
    """
    ranked_df = add_running_totals(
        df.withColumn("rows", lit(1)), ["source"], "turn", ["rows"]
    )
    fraction = (col("running_rows") - uniform(seed, "source")) / col("total_rows")
    return ranked_df.select("turn.row_no", "source", fraction.alias("fraction"))


def _split_into_shards(ranked_df: DataFrame, shard_count: int) -> DataFrame:
    bucket_count = BUCKETS_PER_TASK * parallelism(ranked_df.sparkSession)
    bucketed_df = ranked_df.select(
        "row_no",
        struct("fraction", "source").alias("turn"),
        floor(col("fraction") * bucket_count).alias("slice_no"),
        lit(1).alias("rows"),
    )
    position = col("running_rows") - 1
    total = col("total_rows")
    shard = _integer_divide(position * shard_count, total)
    shard_start = _integer_divide(shard * total + shard_count - 1, lit(shard_count))
    return add_running_totals(bucketed_df, [], "turn", ["rows"]).select(
        "row_no",
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
