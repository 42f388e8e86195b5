"""DataFrame helpers shared by the corpus operators. None of them use Python UDFs."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    isnotnull,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Number of 64-bit words in the ``flag_possible_matches`` Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 1 << 20


def wrap_rows(rows: DataFrame, **fields: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``fields`` beside it, avoiding name collisions."""
    helper_columns = [value.alias(name) for name, value in fields.items()]
    return rows.select(struct("*").alias("row"), *helper_columns)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and add ``results``, replacing any columns of the same name."""
    if not results:
        return rows.select("row.*")
    temp_column = f"results_{uuid.uuid4().hex}"
    results_struct = struct(*[value.alias(name) for name, value in results.items()])
    result_columns = {name: col(temp_column)[name] for name in results}
    return (
        rows.select("row.*", results_struct.alias(temp_column))
        .withColumns(result_columns)
        .drop(temp_column)
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random number strictly between 0 and 1 that depends only on the arguments."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52


def flag_possible_matches(rows: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Add ``maybe_listed``, which is false only if ``lookup_df`` has no row matching on ``key``.

    Unflagged rows can skip the shuffle of an exact join. The check uses a Bloom filter of bounded
    size: a very large lookup table causes more false positives but never false negatives.
    """
    bit_position = pmod(xxhash64(key), lit(64 * FILTER_WORDS))
    word_index = shiftright(bit_position, 6)
    bit_offset = (bit_position % 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bloom_filter = lookup_df.groupBy(word_index.alias("word_no")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return (
        rows.join(broadcast(bloom_filter), word_index == col("word_no"), "left")
        .withColumn(
            "maybe_listed", isnotnull(key) & getbit("bits", bit_offset).eqNullSafe(1)
        )
        .drop("word_no", "bits")
    )
