"""Mix sources according to target weights, using only built-in Spark functions.

Each source first contributes all of its documents once per full epoch that fits in its target.
The remainder is a weighted sample without replacement, following Efraimidis and Spirakis, "Weighted
Random Sampling with a Reservoir" (2006): documents are sorted by an exponential key divided by their
quality, then selected until their cumulative size reaches the remaining target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roomtide.functions.numbers import as_column, is_finite
from roomtide.llm.rows import uniform, unwrap_rows, wrap_rows
from roomtide.llm.tasks import workspace
from roomtide.operators.slices import assign_range_buckets, add_running_totals
from roomtide.sources.storage import materialize

# Characters that are rare in prose and frequent in spam, menus and leftover markup.
SYMBOL_PATTERN = r"[!#$%&*<=>@^_{|}~]"
# Ratio of symbols to total bytes at which a text's quality weight is halved.
HALF_WEIGHT_SYMBOL_RATIO = 0.05


def prose_quality(text_column: str) -> Column:
    """Return a sampling weight between 0 and 1 that decreases as the text's symbol ratio rises."""
    symbol_ratio = try_divide(
        regexp_count(text_column, lit(SYMBOL_PATTERN)), octet_length(text_column)
    )
    return 1 / (1 + zeroifnull(symbol_ratio) / HALF_WEIGHT_SYMBOL_RATIO)


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column="source"
) -> DataFrame:
    """Assign ``weight_cycle`` to the sources round-robin, ordered by name with nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = lit([float(weight) for weight in weight_cycle])
    return sources.withColumn("weight", get(weights, source_index % len(weight_cycle)))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | str,
    quality: Column | str,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a ``copies`` column with the number of times each document appears in the mix.

    Also adds ``size``, the source's ``source_size`` and ``target``, and ``taken`` (size times
    copies), replacing any columns of the same name. The budget is ``budget_share`` times the total
    document size and is split across sources by ``weights`` (``source``, ``weight``). Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. A source without a positive, finite weight gets no budget,
    and multiple weights for one source are summed. A null or negative size counts as 0. Documents
    without a positive, finite quality are sampled last. Duplicate rows count separately and are
    interchangeable; ties go to the smaller document. Results are deterministic regardless of
    partitioning. Empty input gives empty output.

    Only keys and sizes are sorted, in balanced range buckets, so a skewed source spans many tasks.
    """
    quality = as_column(quality).cast("double")
    random_value = uniform(seed, id_column)
    sampling_key = when(
        is_finite(quality) & (quality > 0), -log(random_value) / quality
    ).otherwise(math.inf)
    keyed_df = wrap_rows(
        docs,
        source=_null_safe_source_key(source_column),
        size=greatest(as_column(size).cast("long"), lit(0)),
        key=sampling_key,
        draw=random_value,
        row_no=monotonically_increasing_id(),
    )
    sort_key = struct("key", "draw", "size", "row_no")
    keyed_df = materialize(keyed_df, "mix").withColumn("turn", sort_key)

    with workspace(docs.sparkSession, "mix") as scratch:
        sizes_df = keyed_df.select("source", "turn", "size")
        bucketed_df = scratch.add(assign_range_buckets(sizes_df, ["source", "turn"]))
        targets = scratch.add(_targets(bucketed_df, weights, budget_share, max_epochs))
        sampling_plan = materialize(
            targets.join(
                _find_sampling_cutoffs(bucketed_df, targets), "source", "left"
            ),
            "mix",
        )

    copies = col("epochs") + when(col("turn") <= col("last_turn"), 1).otherwise(0)
    return unwrap_rows(
        keyed_df.join(sampling_plan, "source"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
        taken=copies * col("size"),
    )


def explode_epochs(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a 1-based ``epoch``."""
    sampled_df = mixed_df.filter(col("copies") > 0)
    return sampled_df.withColumn("epoch", explode(sequence(lit(1), "copies")))


def _null_safe_source_key(column: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(column).alias("name"))


def _targets(
    sizes_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` size and the number of full ``epochs`` that fit in it.

    Sources reach their caps in order of cap divided by weight. For each source, assuming that only
    the preceding ones are capped gives a candidate size per unit of weight; the true rate is the maximum.
    """
    valid_weights = weights.filter(is_finite("weight") & (col("weight") > 0))
    source_weights = valid_weights.groupBy(
        _null_safe_source_key("source").alias("source")
    ).agg(F.sum("weight").cast("double").alias("weight"))
    source_sizes = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))

    cap = when(isnotnull("weight"), col("source_size") * max_epochs).otherwise(0)
    asc_window = Window.orderBy(cap / col("weight"), "source")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.orderBy((cap / col("weight")).desc(), desc("source"))
    remaining = budget_share * F.sum("source_size").over(full_window) - zeroifnull(
        F.sum(cap).over(preceding_window)
    )
    uncapped_target = zeroifnull(F.max("rate").over(full_window) * col("weight"))
    return (
        source_sizes.join(source_weights, "source", "left")
        .withColumn("rate", remaining / F.sum("weight").over(desc_window))
        .withColumn("target", least(cap.cast("double"), uncapped_target))
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .select("source", "source_size", "target", col("epochs").cast("int"))
    )


def _find_sampling_cutoffs(bucketed_df: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, per source, the sort key of the last document that moves the sample closer to its target."""
    remainder = col("target") - col("epochs") * col("source_size")
    return (
        add_running_totals(bucketed_df, ["source"], "turn", ["size"])
        .join(targets, "source")
        .filter(col("running_size") - col("size") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("turn").alias("last_turn"))
    )
