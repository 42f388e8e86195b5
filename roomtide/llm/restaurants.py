"""Task-side message handlers for the tiles, rows and columns of the Pitman-Yor model's grid."""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from roomtide.llm.arrays import (
    compact_keys,
    lengths_to_offsets,
    pack_arrays,
    run_offsets,
    sum_by,
    unpack,
)
from roomtide.llm.seating import Prior
from roomtide.llm.tasks import Columns
from roomtide.llm.word_grid import WHOLE, Message, WordGrid, merge_partial_sums

Messages = Iterator[Message]

# Log probabilities are rounded to integer multiples of this unit so that sums are order-independent.
LOG_UNIT = 2.0**-34
# A tile flushes its partial sums once it has buffered this many.
SUM_BATCH_SIZE = 500_000


class MessageKind(IntEnum):
    """Message types and their payload arrays. Arrays marked * repeat for each retained Gibbs sample."""

    # Context statistics for a grid row: word, customers, tables*.
    CONTEXTS = 0
    # Parent restaurant statistics for a grid column: word, occurrences, (customers, tables)*.
    DISHES = 1
    # The latest sample of the two above, restricted to words that occur in repeated bigrams.
    BUSY_CONTEXTS = 2
    BUSY_DISHES = 3
    # A tile's singleton bigrams, which always have exactly one table: context, word.
    SINGLE_PAIRS = 4
    # A tile's repeated bigrams: context, word, customers, tables*.
    REPEATED_PAIRS = 5
    # Deltas sent from a tile to its row or column: word, token delta, table delta, repeated bigrams.
    CHANGES = 6
    # Training bigram counts sent to a tile: context, word, tokens.
    COUNTS = 7
    # Tokens sent to a tile for scoring: context, word; then per text: key, tokens, end markers.
    TOKENS = 8
    # A tile's partial sums for per-text aggregation: key, end markers, tokens, known, base score, score.
    SUMS = 9


@dataclass(frozen=True)
class SamplingConfig:
    contexts: Prior = Prior(discount=0.75, strength=10.0)
    parent: Prior = Prior(discount=0.6, strength=1000.0)
    burn_in: int = 2
    seatings: int = 4
    tokens_per_tile: int = 4_000_000
    seed: int = 0


@dataclass(frozen=True)
class ModelTotals:
    """Global model state. ``parent`` holds the parent's customer and table counts per retained sample."""

    sampling: SamplingConfig
    tokens: int
    vocabulary: int
    parent: tuple[tuple[int, int], ...] = ()
    sweep: int = 0

    def new_parent_table(self, sample_idx: int) -> float:
        """Return the weight of a new table for a single word in the parent restaurant."""
        tables = self.parent[sample_idx][1] if self.parent else self.vocabulary
        return self.sampling.parent.new_table_weight(tables) / (self.vocabulary + 1)

    def parent_chances(
        self, customers: np.ndarray, tables: np.ndarray, sample_idx: int
    ) -> np.ndarray:
        prior = self.sampling.parent
        weights = prior.seated_weight(customers, tables) + self.new_parent_table(
            sample_idx
        )
        return weights / (prior.strength + self.parent[sample_idx][0])

    def random(self, row: int, column: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.sampling.seed, self.sweep, row + 1, column + 1]
        )


def count_pairs(grid: WordGrid, chunk: pa.RecordBatch) -> Messages:
    tokens, _ = grid.tokens(chunk["text"])
    compact_ids = compact_keys(tokens)
    codes = np.zeros(compact_ids.max() + 1, np.int64)
    codes[compact_ids] = tokens
    pairs = np.sort(np.roll(compact_ids, 1) << 32 | compact_ids)
    offsets = run_offsets(pairs)
    stripes = (codes % grid.side).astype(np.int32)
    pairs = pairs[offsets[:-1]]
    counts = np.diff(offsets)
    contexts, words = pairs >> 32, pairs & 0xFFFFFFFF
    for row, column, indices in grid.tiles(stripes[contexts], stripes[words]):
        payload = pack_arrays(
            codes[contexts[indices]], codes[words[indices]], counts[indices]
        )
        yield Message(row, column, MessageKind.COUNTS, payload)


def seat_first(row: int, column: int, counts: Messages) -> Messages:
    """Initialize a tile's sampler state with one table per distinct bigram."""
    contexts, words, customers = merge_partial_sums(
        map(Message.open, counts), key_count=2
    )
    tables = np.ones_like(customers)
    is_singleton = customers == 1
    singleton_payload = pack_arrays(contexts[is_singleton], words[is_singleton])
    yield Message(
        row, column, MessageKind.SINGLE_PAIRS, singleton_payload, is_singleton.sum()
    )
    repeated_payload = pack_arrays(
        *(values[~is_singleton] for values in (contexts, words, customers, tables))
    )
    yield Message(
        row,
        column,
        MessageKind.REPEATED_PAIRS,
        repeated_payload,
        customers[~is_singleton].sum(),
    )
    yield from _changes(
        row, column, contexts, words, [customers, tables, tables - is_singleton]
    )


def reseat(totals: ModelTotals, row: int, column: int, parcels: Messages) -> Messages:
    """Resample the table counts for a tile's repeated bigrams."""
    arrays_by_kind = {message.kind: message.open() for message in parcels}
    if MessageKind.REPEATED_PAIRS not in arrays_by_kind:
        return
    contexts, words, customers, *samples = arrays_by_kind[MessageKind.REPEATED_PAIRS]
    context_codes, context_tables = arrays_by_kind[MessageKind.BUSY_CONTEXTS]
    word_codes, *parent_counts = arrays_by_kind[MessageKind.BUSY_DISHES]

    prior = totals.sampling.contexts
    weights = prior.new_table_weight(context_tables)[
        pd.Index(context_codes).get_indexer(contexts)
    ]
    weights *= totals.parent_chances(*parent_counts, -1)[
        pd.Index(word_codes).get_indexer(words)
    ]
    tables = prior.draw_tables(customers, weights, totals.random(row, column))

    payload = pack_arrays(
        contexts, words, customers, *[*samples, tables][-totals.sampling.seatings :]
    )
    yield Message(row, column, MessageKind.REPEATED_PAIRS, payload, customers.sum())
    deltas = [np.zeros_like(tables), tables - samples[-1], np.ones_like(tables)]
    yield from _changes(row, column, contexts, words, deltas)


def _changes(
    row: int, column: int, contexts, words, deltas: list[np.ndarray]
) -> Messages:
    yield Message(
        row, WHOLE, MessageKind.CHANGES, pack_arrays(*sum_by([contexts], deltas))
    )
    yield Message(
        WHOLE, column, MessageKind.CHANGES, pack_arrays(*sum_by([words], deltas))
    )


def update_stripes(
    totals: ModelTotals, row: int, column: int, parcels: Messages
) -> Messages:
    """Apply tile deltas to a grid row or column. For a column, also resample the parent table counts."""
    if WHOLE not in (row, column):
        yield from parcels
        return
    first_message = next(parcels)
    is_new = first_message.kind == MessageKind.CHANGES
    deltas = map(Message.open, chain([first_message] if is_new else [], parcels))
    changed_words, tokens, table_deltas, repeat_counts = merge_partial_sums(
        deltas, key_count=1
    )
    words, tokens, *history = (
        (changed_words, tokens) if is_new else first_message.open()
    )

    # Each table in a context restaurant counts as one customer in the parent restaurant.
    arrays_per_sample = 1 if column == WHOLE else 2
    tables = history[-arrays_per_sample].copy() if history else np.zeros_like(words)
    changed_idx = np.searchsorted(words, changed_words)
    tables[changed_idx] += table_deltas
    kind, active_kind, latest = (
        MessageKind.CONTEXTS,
        MessageKind.BUSY_CONTEXTS,
        [tables],
    )
    if row == WHOLE:
        weights = np.full(len(words), totals.new_parent_table(-1))
        parent_tables = totals.sampling.parent.draw_tables(
            tables, weights, totals.random(row, column)
        )
        kind, active_kind, latest = (
            MessageKind.DISHES,
            MessageKind.BUSY_DISHES,
            [tables, parent_tables],
        )

    samples = [*history, *latest][-arrays_per_sample * totals.sampling.seatings :]
    yield Message(
        row,
        column,
        kind,
        pack_arrays(words, tokens, *samples),
        tables.sum(),
        latest[-1].sum(),
    )
    active_idx = changed_idx[repeat_counts > 0]
    yield Message(
        row,
        column,
        active_kind,
        pack_arrays(*(values[active_idx] for values in (words, *latest))),
    )


def send_tokens(grid: WordGrid, chunk: pa.RecordBatch) -> Messages:
    codes, offsets = grid.tokens(chunk["text"])
    keys = chunk["key"].to_numpy()
    stripes = (codes % grid.side).astype(np.int32)
    for row, column, indices in grid.tiles(np.roll(stripes, 1), stripes):
        tile_offsets = np.searchsorted(indices, offsets)
        text_idx = np.flatnonzero(np.diff(tile_offsets))
        has_end_marker = (
            indices[tile_offsets[text_idx + 1] - 1] == offsets[text_idx + 1] - 1
        )
        text_metadata = (
            keys[text_idx],
            np.diff(tile_offsets)[text_idx],
            has_end_marker,
        )
        payload = pack_arrays(codes[indices - 1], codes[indices], *text_metadata)
        yield Message(row, column, MessageKind.TOKENS, payload)


def score_tile(
    grid: WordGrid,
    totals: ModelTotals,
    smoothing: float,
    row: int,
    column: int,
    parcels: Messages,
) -> Messages:
    """Score a tile's tokens and emit partial sums per text. Model messages must precede the tokens."""
    model_payloads = {}
    model = None
    partial_sums = []
    buffered_count = 0
    for message in parcels:
        if message.kind != MessageKind.TOKENS:
            model_payloads[message.kind] = message.payload
            continue
        model = model or _TileModel(grid, totals, model_payloads)
        partial_sums.append(_sum_per_text(model, totals, smoothing, *message.open()))
        buffered_count += len(partial_sums[-1][0])
        if buffered_count >= SUM_BATCH_SIZE:
            yield from _emit_sums(grid, partial_sums)
            partial_sums, buffered_count = [], 0
    if partial_sums:
        yield from _emit_sums(grid, partial_sums)


def _sum_per_text(
    model: "_TileModel",
    totals: ModelTotals,
    smoothing: float,
    contexts,
    words,
    keys,
    lengths,
    end_markers,
) -> list[np.ndarray]:
    counts, probs = model.predict(contexts, words)
    base_probs = (counts + smoothing) / (
        totals.tokens + smoothing * (totals.vocabulary + 1)
    )
    log_probs = [np.rint(np.log10(values) / LOG_UNIT) for values in (base_probs, probs)]
    starts = lengths_to_offsets(lengths)[:-1]
    sums = [np.add.reduceat(values, starts) for values in (np.sign(counts), *log_probs)]
    return [keys, end_markers, lengths, *sums]


def _emit_sums(grid: WordGrid, partial_sums: list[list[np.ndarray]]) -> Messages:
    """Partition partial sums by text key. Both float64 scores are bit-cast to int64 for serialization."""
    columns = [
        values.view(np.int64)
        for values in merge_partial_sums(partial_sums, key_count=1)
    ]
    keys = columns[0]
    for row, column, indices in grid.tiles(keys % grid.side, (keys >> 32) % grid.side):
        yield Message(
            row,
            column,
            MessageKind.SUMS,
            pack_arrays(*(values[indices] for values in columns)),
        )


def add_up_texts(row: int, column: int, parcels: Messages) -> Iterator[Columns]:
    """Merge partial sums per text. Duplicate rows share a key, so divide by the end marker count (one per row)."""

    def decode_sums(message: Message) -> list[np.ndarray]:
        *counts, base_score, score = message.open()
        return [*counts, base_score.view(np.float64), score.view(np.float64)]

    keys, copies, n_tokens, n_known, base_score, score = merge_partial_sums(
        map(decode_sums, parcels), key_count=1
    )
    yield {
        "key": keys,
        "n_tokens": n_tokens // copies,
        "n_known": n_known // copies,
        "base_score": base_score / copies * LOG_UNIT,
        "score": score / copies * LOG_UNIT,
    }


class _TileModel:
    """Lookup tables for one tile. The last entry of each is the fallback for unseen keys."""

    def __init__(self, grid: WordGrid, totals: ModelTotals, payloads: dict[int, bytes]):
        self._grid = grid
        prior = totals.sampling.contexts
        n_samples = len(totals.parent)

        def pop_padded_arrays(kind: MessageKind, count: int) -> list[np.ndarray]:
            arrays = (
                unpack(payloads.pop(kind))
                if kind in payloads
                else [np.empty(0, int)] * count
            )
            return [np.append(arrays.pop(0), 0) for _ in range(count)]

        self._load_words(
            totals, *pop_padded_arrays(MessageKind.DISHES, 2 + 2 * n_samples)
        )
        self._load_contexts(
            prior, *pop_padded_arrays(MessageKind.CONTEXTS, 2 + n_samples)
        )
        singleton_ids = self._pair_numbers(
            *self._places(*pop_padded_arrays(MessageKind.SINGLE_PAIRS, 2))
        )[:-1]
        self._load_pairs(
            prior,
            singleton_ids,
            *pop_padded_arrays(MessageKind.REPEATED_PAIRS, 3 + n_samples),
        )

    def _load_words(
        self, totals: ModelTotals, codes, counts, *samples: np.ndarray
    ) -> None:
        self._words, self._word_counts = codes[:-1], counts
        self._parent_chances = np.empty((len(codes), len(totals.parent)))
        for sample_idx, (customers, tables) in enumerate(
            zip(samples[::2], samples[1::2])
        ):
            self._parent_chances[:, sample_idx] = totals.parent_chances(
                customers, tables, sample_idx
            )

    def _load_contexts(
        self, prior: Prior, codes, customers, *tables: np.ndarray
    ) -> None:
        self._contexts, self._all_weight = codes[:-1], prior.strength + customers
        self._new_table_weights = prior.new_table_weight(np.column_stack(tables))

    def _load_pairs(
        self, prior: Prior, singleton_ids, contexts, words, customers, *tables
    ) -> None:
        repeated_ids = self._pair_numbers(*self._places(contexts, words))[:-1]
        self._pairs = pd.Index(np.concatenate([singleton_ids, repeated_ids]))
        self._seated_weights = np.concatenate(
            [
                np.full(len(singleton_ids), prior.seated_weight(1, 1)),
                prior.seated_weight(customers, np.mean(tables, axis=0)),
            ]
        )

    def predict(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's training count and its mean predictive probability given its context."""
        context_idx, word_idx = self._places(contexts, words)
        discounted_counts = self._seated_weights[
            self._pairs.get_indexer(self._pair_numbers(context_idx, word_idx))
        ]
        backoff_weights = self._new_table_weights.take(context_idx, axis=0)
        backoff_mass = np.einsum(
            "ij,ij->i", backoff_weights, self._parent_chances.take(word_idx, axis=0)
        )
        probs = (
            discounted_counts + backoff_mass / backoff_weights.shape[1]
        ) / self._all_weight[context_idx]
        return self._word_counts[word_idx], probs

    def _places(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._grid.places(self._contexts, contexts), self._grid.places(
            self._words, words
        )

    def _pair_numbers(
        self, context_idx: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        return context_idx * (len(self._words) + 1) + word_idx
