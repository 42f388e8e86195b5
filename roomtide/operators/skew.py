"""Skew handling that spreads hot keys and heavily duplicated rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, struct

from roomtide.session import parallelism

COPIES_PER_CHUNK = 10_000


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join so that Spark can split a hot key even if the result is grouped by ``keys``.

    Adaptive query execution (AQE) skips skew join optimization if the next aggregation could reuse
    the join's partitioning. Selecting the keys from a copy hides that partitioning.
    """
    joined_df = left_df.join(right_df.withColumn("keys", struct(*keys)), list(keys))
    return joined_df.drop(*keys).select("keys.*", "*").drop("keys")


def skew_aware_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join, hiding the output partitioning from AQE as in ``skew_aware_join``."""
    unmatched_df = left_df.withColumn("keys", struct(*keys)).join(
        right_df, list(keys), "left_anti"
    )
    return unmatched_df.drop(*keys).select("keys.*", "*").drop("keys")


def skew_aware_aggregate(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` so that Spark can split a hot key when the result is joined back.

    AQE skips skew join optimization if one side is already partitioned by the join keys.
    Grouping by a struct of the keys hides that partitioning.
    """
    aggregated_df = df.groupBy(struct(*keys).alias("keys")).agg(*aggregates)
    return aggregated_df.select("keys.*", "*").drop("keys")


def number_duplicates(
    df: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Number identical rows with a 1-based ``copy_no``, regardless of order or partitioning.

    Duplicates are shuffled as one row and a count. Only large groups are repartitioned, to spread
    them across tasks.
    """
    first_copy = col("first_copy")
    copies = col("copies")
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    small_groups_df = counts_df.filter(copies <= copies_per_chunk).withColumn(
        "first_copy", lit(1)
    )
    large_groups_df = (
        counts_df.filter(copies > copies_per_chunk)
        .withColumn(
            "first_copy", explode(sequence(lit(1), copies, lit(copies_per_chunk)))
        )
        .repartition(parallelism(df.sparkSession), *df.columns, first_copy)
    )
    copy_numbers = sequence(
        first_copy, least(first_copy + copies_per_chunk - 1, copies)
    )
    return small_groups_df.union(large_groups_df).select(
        *df.columns, explode(copy_numbers).alias("copy_no")
    )
