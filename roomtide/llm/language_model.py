"""Text scoring with a hierarchical Pitman-Yor bigram model.

Based on Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In
Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens
that follow it. Each table contributes a customer to a parent restaurant shared by all contexts,
whose base distribution is uniform over the vocabulary plus one unknown word.

A Gibbs sweep resamples all context restaurants by tile, and then the parent by stripe. As in other
distributed Gibbs samplers, samples within a sweep use the totals from the previous sweep. A token's
probability is its mean predictive probability over the last few seating arrangements. No unigrams
or bigrams from the training data are pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from roomtide.llm.arrays import run_offsets
from roomtide.llm.restaurants import (
    MessageKind,
    SamplingConfig,
    ModelTotals,
    add_up_texts,
    count_pairs,
    reseat,
    score_tile,
    seat_first,
    send_tokens,
    update_stripes,
)
from roomtide.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    workspace,
)
from roomtide.llm.word_grid import (
    WordGrid,
    hash_tokens,
    map_texts_to_messages,
    merge_partial_sums,
)
from roomtide.sources.storage import TempTables, materialize

# Maximum number of words given short codes, which bounds the data sent to every task.
FREQUENT_WORDS = 1 << 20
# Tiles that score more text than this, e.g. because of a hot bigram, are replicated.
SCORED_BYTES_PER_TASK = 64 << 20
# Each task pre-aggregates word counts over this many chunks before returning them to Spark.
CHUNKS_PER_COUNT = 8


@dataclass(frozen=True)
class PitmanYorModel:
    grid: WordGrid
    totals: ModelTotals
    parcels: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sampling: SamplingConfig = SamplingConfig(),
        text_column: str = "text",
    ) -> "PitmanYorModel":
        """Train on all texts, without truncation or deduplication.

        Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
        Null texts are treated as empty. With empty input, every token is the unknown word and has
        probability 1. The same rows and seed produce the same model regardless of partitioning.
        """
        spark = docs.sparkSession
        texts = docs.select(_raw_text(text_column))
        with workspace(spark, "restaurants") as scratch, TempTables(
            spark, "seating"
        ) as sweeps:
            frequent_words, n_tokens, vocab_size = _compute_vocabulary_stats(
                texts, scratch
            )
            grid = WordGrid(
                math.isqrt(n_tokens // sampling.tokens_per_tile) + 1, frequent_words
            )
            totals = ModelTotals(sampling, n_tokens, vocab_size)

            tiles = grid.deliver(
                map_texts_to_messages(texts, partial(count_pairs, grid)), seat_first
            )
            initial_state = scratch.add(
                grid.deliver(tiles, partial(update_stripes, totals))
            )
            state, totals = initial_state, _advance_totals(totals, initial_state)
            for _ in range(sampling.burn_in + sampling.seatings):
                active = _filter_by_kind(
                    state,
                    MessageKind.BUSY_CONTEXTS,
                    MessageKind.BUSY_DISHES,
                    MessageKind.REPEATED_PAIRS,
                )
                tiles = grid.deliver(grid.to_tiles(active), partial(reseat, totals))
                updates = tiles.union(
                    _filter_by_kind(state, MessageKind.CONTEXTS, MessageKind.DISHES)
                )
                state = sweeps.replace(
                    grid.deliver(updates, partial(update_stripes, totals))
                )
                totals = _advance_totals(totals, state)

            sampled = _filter_by_kind(
                state,
                MessageKind.CONTEXTS,
                MessageKind.DISHES,
                MessageKind.REPEATED_PAIRS,
            )
            messages = materialize(
                sampled.union(_filter_by_kind(initial_state, MessageKind.SINGLE_PAIRS)),
                "model",
            )
        return cls(grid, totals, messages)

    def score(
        self,
        docs: DataFrame,
        smoothing: float = 0.1,
        text_column="text",
        id_column="doc_id",
    ) -> DataFrame:
        """Return each document's id, ``n_tokens``, ``n_known``, two scores and ``perplexity``.

        ``score`` is the log10 probability of the full, untruncated text. ``base_score`` is the same
        under a baseline unigram model with additive ``smoothing``. A null or empty text is scored
        as a single end token. Duplicate rows and rows with null or duplicate ids each get the
        scores of their own text. Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(col(id_column).alias("id"), _raw_text(text_column))
        texts = texts.withColumn("key", xxhash64("id", "text"))
        schema = (
            "key long, n_tokens long, n_known long, base_score double, score double"
        )
        sizes = materialize(
            texts.select("id", "key", octet_length("text").alias("size")), "keys"
        )
        with workspace(docs.sparkSession, "lanes") as scratch:
            tiles = self._tokens_with_model(texts, scratch.add(self._lanes(sizes)))
            score_fn = partial(score_tile, self.grid, self.totals, smoothing)
            partial_sums = self.grid.deliver(tiles, score_fn, col("lane"))
            scores = materialize(
                self.grid.finish(partial_sums, add_up_texts, schema), "scores"
            )
        return (
            sizes.select("id", "key")
            .join(scores, "key")
            .drop("key")
            .withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
            .withColumnRenamed("id", id_column)
        )

    def _tokens_with_model(self, texts: DataFrame, salt_counts: DataFrame) -> DataFrame:
        """Salt each tile's tokens by ``lane`` and union them with one model shard copy per salt."""
        tile_keys = ["row", "column"]
        n_salts = coalesce("lanes", lit(1))
        model = self.grid.to_tiles(self.parcels).join(salt_counts, tile_keys, "left")
        model = model.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
        tokens = (
            map_texts_to_messages(
                texts.select("key", "text"), partial(send_tokens, self.grid)
            )
            .withColumn("lane", spark_partition_id())
            .join(salt_counts, tile_keys, "left")
            .withColumn("lane", col("lane") % n_salts)
        )
        return model.unionByName(tokens)

    def _lanes(self, sizes: DataFrame) -> DataFrame:
        """Estimate how many tasks each hot tile needs from its share of the training tokens."""
        total_bytes = sizes.agg(zeroifnull(F.sum("size"))).first()[0]
        tasks_per_token = (
            total_bytes / SCORED_BYTES_PER_TASK / max(self.totals.tokens, 1)
        )
        tiles = _filter_by_kind(
            self.parcels, MessageKind.SINGLE_PAIRS, MessageKind.REPEATED_PAIRS
        ).groupBy("row", "column")
        salt_counts = tiles.agg(
            ceil(F.sum("customers") * tasks_per_token).alias("lanes")
        )
        return salt_counts.filter(col("lanes") > 1)


def _filter_by_kind(messages: DataFrame, *kinds: MessageKind) -> DataFrame:
    return messages.filter(col("kind").isin(*map(int, kinds)))


def _raw_text(column: str) -> Column:
    """Cast to string, treating null as empty. Words compare bytewise, so invalid UTF-8 is fine."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def _count_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
    hashes = np.sort(hash_tokens(chunk["text"])[0])
    offsets = run_offsets(hashes)
    return [hashes[offsets[:-1]], np.diff(offsets)]


def _count_words(batches: Batches) -> Iterator[Columns]:
    counts = map(_count_chunk, iter_chunks(batches, 2 * CHUNK_BYTES))
    while partial_counts := list(islice(counts, CHUNKS_PER_COUNT)):
        yield dict(
            zip(("word", "tokens"), merge_partial_sums(partial_counts, key_count=1))
        )


def _compute_vocabulary_stats(
    texts: DataFrame, scratch: TempTables
) -> tuple[np.ndarray, int, int]:
    """Return the frequent word hashes in rank order, the token count and the vocabulary size."""
    counts = map_batches(texts, _count_words, "word long, tokens long")
    counts = scratch.add(counts.groupBy("word").agg(F.sum("tokens").alias("tokens")))
    log_bucket = floor(log2("tokens"))
    histogram = counts.groupBy(log_bucket).agg(count("*"), F.sum("tokens")).collect()
    top_buckets, vocab_size, n_tokens = [], 0, 0
    for bucket, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        vocab_size = vocab_size + bucket_words
        n_tokens = n_tokens + bucket_tokens
        if vocab_size <= FREQUENT_WORDS:
            top_buckets.append(bucket)
    frequent_words = counts.filter(log_bucket.isin(top_buckets)).toArrow()
    ranked = frequent_words.sort_by([("tokens", "descending"), ("word", "ascending")])
    return ranked["word"].to_numpy(), n_tokens, vocab_size


def _advance_totals(totals: ModelTotals, state: DataFrame) -> ModelTotals:
    sums = [zeroifnull(F.sum(name)) for name in ("customers", "tables")]
    parent = (
        *totals.parent,
        tuple(_filter_by_kind(state, MessageKind.DISHES).agg(*sums).first()),
    )
    return replace(
        totals, parent=parent[-totals.sampling.seatings :], sweep=totals.sweep + 1
    )
