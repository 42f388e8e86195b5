"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

_SMALL_KEY_LIMIT = 1 << 30


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal ``keys``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling under ``limit`` without its last item."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    for start, stop in pairwise(run_offsets(keys[order])):
        yield int(keys[order[start]]), order[start:stop]


def sum_by(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Group by one or two int64 ``keys``; return the sorted keys, then the sums of ``values``."""
    group_keys = (
        keys[0]
        if len(keys) == 1
        else compact_keys(keys[0]) << 32 | compact_keys(keys[1])
    )
    order = np.argsort(group_keys)
    starts = run_offsets(group_keys[order])[:-1]
    first_indices = order[starts]
    sums = [np.add.reduceat(value[order], starts) for value in values]
    return [key[first_indices] for key in keys] + sums


def compact_keys(keys: np.ndarray) -> np.ndarray:
    """Map keys to order-preserving codes below 2**31. Only negative and large keys need ranking."""
    outlier_indices = np.flatnonzero((keys < 0) | (keys >= _SMALL_KEY_LIMIT))
    distinct, ranks = np.unique(keys[outlier_indices], return_inverse=True)
    codes = keys + np.count_nonzero(distinct < 0)
    codes[outlier_indices] = ranks + _SMALL_KEY_LIMIT * (keys[outlier_indices] > 0)
    return codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays, splitting them into byte planes so small values compress well.

    Negative and large values are stored separately so outliers do not increase the byte width of
    the remaining values.
    """
    header, planes = [len(arrays)], []
    for array in arrays:
        values = (
            np.asarray(array)
            .astype(np.int64, casting="same_kind", copy=False)
            .view(np.uint64)
        )
        outlier_indices = np.flatnonzero(values >= _SMALL_KEY_LIMIT)
        # Offset small values by one to reserve zero as the outlier sentinel.
        small_values = values.astype(np.uint32) + 1
        small_values[outlier_indices] = 0
        for segment in (small_values, values[outlier_indices]):
            width = (int(segment.max(initial=0)).bit_length() + 7) // 8
            header += [width, len(segment)]
            planes += [
                (segment >> 8 * byte_index).astype(np.uint8)
                for byte_index in reversed(range(width))
            ]
    return zstandard.compress(b"".join([np.array(header, "<i8"), *planes]), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    buffer = np.frombuffer(zstandard.decompress(packed), np.uint8)
    header_end = 8 * (1 + 4 * buffer[:8].view("<i8")[0])
    shapes = buffer[8:header_end].view("<i8").reshape(-1, 2)
    offsets = header_end + lengths_to_offsets(shapes.prod(axis=1))

    def decode_segment(index: int, dtype: type) -> np.ndarray:
        values = np.zeros(shapes[index, 1], dtype)
        for plane in buffer[offsets[index] : offsets[index + 1]].reshape(shapes[index]):
            values <<= 8
            values |= plane
        return values

    arrays = []
    for index in range(0, len(shapes), 2):
        small_values = decode_segment(index, np.int32)
        outliers = decode_segment(index + 1, np.uint64)
        arrays.append(np.subtract(small_values, 1, dtype=np.int64))
        if len(outliers):
            arrays[-1][small_values == 0] = outliers.view(np.int64)
    return arrays
