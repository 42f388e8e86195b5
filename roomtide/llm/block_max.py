"""Block-max WAND over one shard of an inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). A document
is scored only if it passes two upper-bound checks against the current k-th best score: WAND's pivot
check, using each term's maximum score, and then the same check using its block's maximum scores.

Documents are processed in batches, which suits NumPy and queries with hundreds of terms. Short
posting lists do not benefit from skipping, so they are scanned in full and contribute exact scores
to both checks. Long lists, which hold most of the postings, are probed only for candidates that
pass. Candidates with the highest upper bounds are scored first to raise the threshold early.

With this many terms, large blocks would give bounds too loose to prune any document. Blocks are
therefore small, and a single matrix multiplication sums their maxima for a batch of queries.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from roomtide.llm.arrays import lengths_to_offsets, concat_ranges

# A posting list is long if it contains at least 1/N of the documents, where N is this value.
LONG_POSTING_LIST_THRESHOLD = 40
# Maximum number of entries used to unpack long lists for random access, longest list first.
MAX_UNPACKED_SLOTS = 16_000_000

Hits = tuple[np.ndarray, np.ndarray]


class ShardSearcher:
    """Top-k search over the posting lists of one shard.

    Posting list i consists of the next ``counts[i]`` entries of ``docs`` and ``impacts``. Values in
    ``docs`` are indices into ``doc_ids``.

    Each term contributes weight times impact, rounded to an integer, to a document's score. Sums
    are therefore exact in any order, so identical documents tie wherever they are stored.

    Block i holds the i-th document from each end, in slots i and i + num_blocks. If documents are
    sorted by length, this pairs each long document with one that barely raises the block maxima.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        counts: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self._blocks = num_blocks = -(-len(doc_ids) // 2)
        doc_to_slot = np.r_[:num_blocks, 2 * num_blocks - 1 : num_blocks - 1 : -1][
            : len(doc_ids)
        ]
        slots = doc_to_slot.astype(np.min_scalar_type(2 * num_blocks))[docs]
        self._doc_ids = np.zeros(2 * num_blocks, doc_ids.dtype)
        self._doc_ids[doc_to_slot] = doc_ids
        self._impacts = impacts
        offsets = lengths_to_offsets(counts)
        self._scored = _ScoredPostingLists(offsets, slots, impacts)
        self.documents_scored = self.postings_read = 0

        long_list_ids = np.flatnonzero(
            counts >= len(doc_ids) / LONG_POSTING_LIST_THRESHOLD
        )
        long_list_ids = long_list_ids[
            np.argsort(-counts[long_list_ids])[: MAX_UNPACKED_SLOTS // (2 * num_blocks)]
        ]
        self._long_no = np.full(len(counts), -1, np.int32)
        self._long_no[long_list_ids] = np.arange(len(long_list_ids))
        self._before_long = offsets[long_list_ids] - 1
        # One-based position of each document in each long list, or zero if absent.
        self._places = np.zeros((2 * num_blocks, len(long_list_ids)), slots.dtype)
        self._block_max = np.zeros((len(long_list_ids), num_blocks), np.float32)
        for long_index, (start, stop) in enumerate(
            zip(offsets[long_list_ids], offsets[long_list_ids + 1])
        ):
            self._places[slots[start:stop], long_index] = np.arange(1, stop - start + 1)
            dense_impacts = np.zeros(2 * num_blocks, np.float32)
            dense_impacts[slots[start:stop]] = impacts[start:stop]
            self._block_max[long_index] = np.maximum(
                dense_impacts[:num_blocks], dense_impacts[num_blocks:]
            )
        self._list_max = self._block_max.max(axis=1)

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, threshold: float
    ) -> Hits:
        """Return the ids and scores of the top k documents that meet a positive ``threshold``."""
        return next(
            self.top_of_each(
                list_ids, weights, np.array([0, len(list_ids)]), k, [threshold]
            )
        )

    def top_of_each(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        k: int,
        thresholds: Sequence[float],
    ) -> Iterator[Hits]:
        """Run ``top`` for a batch of queries whose concatenated terms are delimited by ``offsets``.

        A posting list must have the same weight in every query.
        """
        long_indices = self._long_no[list_ids]
        long_terms = np.flatnonzero(long_indices >= 0)
        short_terms = np.flatnonzero(long_indices < 0)

        def split_by_query(terms: np.ndarray, *columns: np.ndarray) -> list[tuple]:
            split_points = np.searchsorted(terms, offsets[1:-1])
            return list(
                zip(*[np.split(column[terms], split_points) for column in columns])
            )

        self._scored.weigh(list_ids[short_terms], weights[short_terms])
        long_by_query = split_by_query(long_terms, long_indices, weights)
        queries = zip(
            split_by_query(short_terms, list_ids),
            long_by_query,
            self._bounds(long_by_query),
            thresholds,
        )
        for scan_args, probe_args, bounds, threshold in queries:
            yield self._best(
                self._read_outright(*scan_args), *probe_args, *bounds, k, threshold
            )

    def _bounds(self, queries: list[tuple]) -> Iterator[tuple[float, np.ndarray]]:
        """Yield shard-wide and per-block upper bounds on each query's score from long lists."""
        # The safety margin covers the worst-case rounding error of a float32 sum.
        margin = 1 + (len(self._list_max) + 4) * 2.0**-22
        batch_size = max(1, MAX_UNPACKED_SLOTS // (4 * max(self._block_max.shape)))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            weight_matrix = np.zeros((len(batch), len(self._list_max)), np.float32)
            for row, (long_indices, weights) in zip(weight_matrix, batch):
                row[long_indices] = weights * margin
            yield from zip(
                (weight_matrix @ self._list_max).tolist(),
                weight_matrix @ self._block_max,
            )

    def _best(
        self,
        partial_scores,
        long_indices,
        weights,
        list_bound,
        block_bounds,
        k,
        threshold,
    ) -> Hits:
        top_docs = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2 * k
        # Rounding to integers adds less than one per term.
        tolerance = len(long_indices)
        is_pivot = partial_scores >= threshold - tolerance - list_bound
        passes_block_max = partial_scores.reshape(2, -1) >= np.subtract(
            threshold - tolerance, block_bounds, dtype=float
        )
        pivots = (is_pivot & passes_block_max.ravel()).nonzero()[0]
        bounds = partial_scores[pivots] + block_bounds.take(pivots, mode="wrap")

        while (is_candidate := (bounds > 0) & (bounds >= threshold - tolerance)).any():
            pivots = pivots[is_candidate]
            bounds = bounds[is_candidate]
            batch = (
                bounds.argpartition(-batch_size)[-batch_size:]
                if batch_size < len(bounds)
                else slice(None)
            )
            docs, bounds[batch], batch_size = pivots[batch], 0, 4 * batch_size
            exact_scores = partial_scores[docs] + self._open_at(
                docs, long_indices, weights
            )
            if (meets_threshold := exact_scores >= threshold).any():
                top_docs = np.concatenate([top_docs, docs[meets_threshold]])
                scores = np.concatenate([scores, exact_scores[meets_threshold]])
                ranking = np.lexsort((self._doc_ids[top_docs], -scores))[:k]
                top_docs = top_docs[ranking]
                scores = scores[ranking]
                if len(top_docs) == k:
                    threshold = scores[-1]
        return self._doc_ids[top_docs], scores

    def _read_outright(self, list_ids: np.ndarray) -> np.ndarray:
        slots, scores = self._scored.read(list_ids)
        self.postings_read += len(slots)
        return np.bincount(slots, scores, 2 * self._blocks)

    def _open_at(
        self, docs: np.ndarray, long_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact score contribution of the long lists for each of ``docs``."""
        self.documents_scored += len(docs)
        positions = self._places.take(docs, axis=0).take(long_indices, axis=1)
        impacts = self._impacts.take(self._before_long[long_indices] + positions)
        return np.rint(impacts * (positions > 0) * weights).sum(axis=1)


class _ScoredPostingLists:
    """Posting lists with scores computed once and cached across queries.

    Each posting is packed into one integer, with its slot in the low bits. Each list is viewed as
    a binary value so Arrow can copy it in bulk rather than one posting at a time.
    """

    def __init__(self, offsets: np.ndarray, slots: np.ndarray, impacts: np.ndarray):
        self._offsets = offsets
        self._slots = slots
        self._impacts = impacts
        self._slot_bits = int(slots.max(initial=0)).bit_length()
        self._weights = np.full(len(offsets) - 1, np.nan)
        self._postings = np.zeros(len(slots), np.int64)
        buffers = [
            None,
            *map(pa.py_buffer, (offsets * self._postings.itemsize, self._postings)),
        ]
        self._strings = pa.Array.from_buffers(
            pa.large_binary(), len(self._weights), buffers
        )

    def weigh(self, list_ids: np.ndarray, weights: np.ndarray) -> None:
        is_stale = self._weights[list_ids] != weights
        self._weights[list_ids[is_stale]] = weights[is_stale]
        stale_ids = np.unique(list_ids[is_stale])
        counts = self._offsets[stale_ids + 1] - self._offsets[stale_ids]
        posting_indices = concat_ranges(self._offsets[stale_ids], counts)
        scores = np.rint(
            self._impacts[posting_indices] * self._weights[stale_ids].repeat(counts)
        )
        if scores.max(initial=0) >= 2.0 ** (63 - self._slot_bits):
            raise OverflowError("a term scores too high to be added up exactly")
        shifted_scores = scores.astype(np.int64) << self._slot_bits
        self._postings[posting_indices] = shifted_scores | self._slots[posting_indices]

    def read(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and scores of all postings in ``list_ids``. Call ``weigh`` on them first."""
        postings = np.frombuffer(self._strings.take(list_ids).buffers()[2], np.int64)
        return postings & ((1 << self._slot_bits) - 1), postings >> self._slot_bits
