"""Partition word pairs over a 2D grid and shuffle them as packed arrays.

A pair's first word determines the row of its cell and its second word the column. This avoids skew
by spreading a frequent word's pairs over a whole row or column, while each cell needs data for
only two vocabulary shards. Each DataFrame row is a message: a batch of pairs or words with the
same destination, compressed to a few bytes each.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence, when

from roomtide.llm.arrays import iter_group_indices, sum_by, unpack
from roomtide.llm.tasks import (
    CHUNK_BYTES,
    Rows,
    iter_chunks,
    iter_rows,
    batch_rows,
    map_batches,
    map_rows,
)
from roomtide.llm.words import hash_words
from roomtide.session import parallelism

# Wildcard coordinate: as a message's column it addresses the whole row, and vice versa.
WHOLE = -1
# Hash of the boundary token, which marks both the end and the start of a text.
BOUNDARY = 0
# Partial sums are merged once this many entries are buffered.
ENTRY_BATCH_SIZE = 2_000_000

# Prime, so that different salts (the "lane" column) of one cell map to different partitions.
_LANE_STRIDE = 7919
_MESSAGE_SCHEMA = (
    "row int, column int, kind int, payload binary, customers long, tables long"
)


class Message(NamedTuple):
    """A packed batch. ``customers`` and ``tables`` are payload totals that Spark can aggregate."""

    row: int
    column: int
    kind: int
    payload: bytes
    customers: int = 0
    tables: int = 0

    def open(self) -> list[np.ndarray]:
        return unpack(self.payload)


MessageHandler = Callable[[int, int, Iterator[Message]], Iterable]


@dataclass(frozen=True)
class WordGrid:
    """A 2D partitioner for word pairs.

    A word's code is its rank in ``frequent``, or otherwise its hash with the sign bit set. Small
    codes only improve compression: rare words are still distinguished and modelled.
    """

    side: int
    frequent: np.ndarray

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token codes and the offsets of the texts.

        Every text ends in the boundary token, so rolling by one gives each token's predecessor.
        """
        hashes, offsets = hash_tokens(texts)
        codes = self._ranks.get_indexer(hashes)
        rare_indices = np.flatnonzero(codes < 0)
        codes[rare_indices] = hashes[rare_indices] | np.iinfo(np.int64).min
        return codes, offsets

    def places(self, shard: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each code's index in the sorted ``shard`` of its row or column, or -1 if absent.

        A shard contains all of its frequent ranks, so only the rare codes, which sort first, need
        a binary search.
        """
        rare_in_shard = np.searchsorted(shard, 0)
        rare_indices = np.flatnonzero(codes < 0)
        indices = codes // self.side + rare_in_shard
        positions = np.searchsorted(shard, codes[rare_indices])
        is_match = positions < rare_in_shard
        is_match[is_match] = shard[positions[is_match]] == codes[rare_indices[is_match]]
        indices[rare_indices] = np.where(is_match, positions, -1)
        return indices

    def tiles(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the row, column and pair indices of each non-empty cell."""
        cell_ids = rows * self.side + columns
        for cell_id, indices in iter_group_indices(
            cell_ids.astype(np.min_scalar_type(self.side**2))
        ):
            yield *divmod(cell_id, self.side), indices

    def to_tiles(self, messages: DataFrame) -> DataFrame:
        """Replicate messages addressed to a whole row or column to each of its cells."""
        all_coordinates = sequence(lit(0), lit(self.side - 1))
        for axis in ("row", "column"):
            destinations = when(col(axis) == WHOLE, all_coordinates).otherwise(
                array(axis)
            )
            messages = messages.withColumn(axis, explode(destinations))
        return messages

    def deliver(
        self, messages: DataFrame, handle: MessageHandler, salt: Column | None = None
    ) -> DataFrame:
        """Apply ``handle`` to each cell's messages, sorted by kind, and return those it emits.

        With ``salt``, a cell's messages are split across tasks by salt value.
        """
        return map_rows(
            self._gathered(messages, salt),
            partial(_dispatch_by_cell, handle),
            _MESSAGE_SCHEMA,
        )

    def finish(
        self, messages: DataFrame, handle: MessageHandler, schema: str
    ) -> DataFrame:
        """Like ``deliver``, but ``handle`` yields column batches matching ``schema``."""
        partitioned = self._gathered(messages, None)
        return map_batches(
            partitioned,
            lambda batches: _dispatch_by_cell(handle, iter_rows(batches)),
            schema,
        )

    def _gathered(self, messages: DataFrame, salt: Column | None) -> DataFrame:
        """Partition cells round-robin: they are few and similar in size, so hashing would skew."""
        num_partitions = parallelism(messages.sparkSession)
        num_cells = (self.side + 1) ** 2
        if salt is None:
            num_partitions = min(num_partitions, num_cells)
            salt = lit(0)
        cell_id = (col("row") + 1) * (self.side + 1) + col("column") + 1
        partition_id = pmod(
            cell_id + col("lane").cast("long") * _LANE_STRIDE, lit(num_partitions)
        ).cast("int")
        partitioned = messages.select(
            salt.alias("lane"), *Message._fields
        ).repartitionById(num_partitions, partition_id)
        return partitioned.sortWithinPartitions("row", "column", "lane", "kind")

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.frequent)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, with a boundary token after each text, and the offsets of the texts."""
    hashes, offsets = hash_words(texts)
    return np.insert(hashes, offsets[1:], BOUNDARY), offsets + np.arange(len(offsets))


def map_texts_to_messages(
    texts: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Message]]
) -> DataFrame:
    """Apply ``func`` to each chunk of ``texts`` and return the messages it emits."""

    def process_partition(batches):
        messages = (
            message
            for chunk in iter_chunks(batches, 2 * CHUNK_BYTES)
            for message in func(chunk)
        )
        return batch_rows(messages, Message._fields)

    return map_batches(texts, process_partition, _MESSAGE_SCHEMA)


def _dispatch_by_cell(handle: MessageHandler, rows: Rows) -> Iterator:
    for (_, row, column), cell_rows in groupby(rows, key=lambda values: values[:3]):
        yield from handle(row, column, (Message(*values[1:]) for values in cell_rows))


def merge_partial_sums(
    parts: Iterable[list[np.ndarray]], key_count: int
) -> list[np.ndarray]:
    """Group by the first ``key_count`` arrays and sum the rest. The result is sorted by key."""
    buffer, pending_count = [], 0

    def merge() -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        return sum_by(columns[:key_count], columns[key_count:])

    for part in parts:
        if pending_count >= ENTRY_BATCH_SIZE:
            buffer, pending_count = [merge()], 0
        buffer.append(part)
        pending_count += len(part[0])
    return merge()
