"""Shingle sets, their MinHash signatures, and the Bayesian test that compares signatures."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from roomtide.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from roomtide.llm.words import split_words

# Signatures are compared this many hashes at a time. Each hash is stored as one byte.
BATCH_SIZE = 32


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have Jaccard similarity >= ``threshold``.

    ``miss_probability`` bounds the false negative rate for pairs at the threshold, and is split
    evenly between banding and pruning. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @cached_property
    def bands(self) -> int:
        band_miss_probability = 1 - self.threshold**self.band_size
        return math.ceil(math.log(self.miss_probability / 2, band_miss_probability))

    @cached_property
    def hashes(self) -> int:
        return BATCH_SIZE * math.ceil(self.bands * self.band_size / BATCH_SIZE)

    @cached_property
    def min_matches(self) -> list[int]:
        """Minimum cumulative number of matching hashes needed after each batch to avoid pruning.

        Implements the test from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
        for Fast Similarity Search" (2012). With a uniform prior and m matches among n hashes, the
        posterior probability of a match rate of at least p is P(Binomial(n + 1, p) <= m).
        A pair at that rate falls below a posterior of e with probability at most e / (1 - p).
        """
        rate = self.threshold + (1 - self.threshold) / 256
        hash_counts = range(BATCH_SIZE, self.hashes + 1, BATCH_SIZE)
        min_posterior = self.miss_probability / 2 / len(hash_counts) * (1 - rate)
        return [
            sum(
                posterior < min_posterior
                for posterior in accumulate(_binomial_pmf(n + 1, rate))
            )
            for n in hash_counts
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        words = split_words(texts)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.codes) + padding * len(texts), np.int64)
        padded[concat_ranges(starts, words.lengths)] = words.hashes()[words.codes]
        factors = self._odd_numbers(self.shingle_words).view(np.int64)
        n_windows = len(padded) - padding
        window_hashes = sum(
            padded[i : i + n_windows] * factor for i, factor in enumerate(factors)
        )

        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        shingles = mix64(window_hashes[concat_ranges(starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        duplicates = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets, True
        )
        return np.delete(shingles, duplicates), offsets - np.searchsorted(
            duplicates, offsets
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature of ``hashes`` bytes per set. It is meaningless for an empty set."""
        nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][nonempty]
        low_bits = shingles.astype(np.uint32)
        min_hashes = np.zeros((self.hashes, len(nonempty)), np.uint32)
        permuted = low_bits.copy()
        for row, factor in zip(
            min_hashes, self._odd_numbers(self.hashes).astype(np.uint32)
        ):
            row[nonempty] = np.minimum.reduceat(
                np.multiply(low_bits, factor, out=permuted), starts
            )
        return mix64(min_hashes).astype(np.uint8).T

    def sizes_allow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether sets of these sizes can reach the similarity threshold."""
        return self._reaches_threshold(np.minimum(a, b), np.maximum(a, b))

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the row pairs that pass pruning after every signature batch."""
        active, matches = np.arange(len(a)), 0
        for start, required in zip(range(0, self.hashes, BATCH_SIZE), self.min_matches):
            batch = signatures[:, start : start + BATCH_SIZE]
            matches = matches + np.count_nonzero(
                batch[a[active]] == batch[b[active]], axis=1
            )
            active = active[matches >= required]
            matches = matches[matches >= required]
        return active

    def first_shared_band(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band for each pair of signatures."""
        equal = (a == b)[:, : self.bands * self.band_size].reshape(
            -1, self.bands, self.band_size
        )
        return equal.all(axis=2).argmax(axis=1)

    def are_similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets reaches the threshold."""
        intersection_size = np.count_nonzero(
            b.take(np.searchsorted(b, a), mode="clip") == a
        )
        return self._reaches_threshold(
            intersection_size, len(a) + len(b) - intersection_size
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _reaches_threshold(self, count, total):
        return (
            count * self._exact_threshold.denominator
            >= total * self._exact_threshold.numerator
        )

    def _odd_numbers(self, count: int) -> np.ndarray:
        return np.random.PCG64(self.seed).random_raw(count) | np.uint64(1)


def _binomial_pmf(trials: int, rate: float) -> np.ndarray:
    """Return the probability of each number of successes from 0 to ``trials``."""
    successes = np.arange(trials + 1)
    log_factorials = np.array([math.lgamma(count + 1) for count in successes])
    log_coeffs = log_factorials[-1] - log_factorials - log_factorials[::-1]
    return np.exp(
        log_coeffs + successes * math.log(rate) + successes[::-1] * math.log1p(-rate)
    )
