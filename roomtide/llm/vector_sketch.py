"""4-bit quantized sketches of unit vectors, each with an upper bound on its quantization error.

By the triangle inequality, the distance between two unit vectors is at least the distance between
their sketches minus both errors. Sketches can therefore prune pairs with no false negatives.
"""

import numpy as np
import pyarrow as pa

# Components are quantized to integers in [-_MAX_QUANTIZED_VALUE, _MAX_QUANTIZED_VALUE].
_MAX_QUANTIZED_VALUE = 7
# An error is a distance between unit vectors, so at most 2. It is rounded up to a multiple of this.
_ERROR_UNIT = 1 / 127
# Exceeds the floating-point error of a squared distance in double precision.
_ROUNDING_TOLERANCE = 1e-9


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_sketches(vectors: np.ndarray) -> list[bytes]:
    """Encode each row as an error byte, then two components per byte. Rows must be non-zero."""
    quantized = np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * _MAX_QUANTIZED_VALUE
    )
    errors = np.linalg.norm(normalize_rows(vectors) - normalize_rows(quantized), axis=1)
    nibbles = (
        np.pad(quantized, ((0, 0), (0, quantized.shape[1] % 2))) + _MAX_QUANTIZED_VALUE
    )
    packed = 16 * nibbles[:, ::2] + nibbles[:, 1::2]
    encoded = np.column_stack([np.ceil(errors / _ERROR_UNIT), packed]).astype(np.uint8)
    return [row.tobytes() for row in encoded]


def may_be_within_distance(
    sketches: pa.BinaryArray, left: np.ndarray, right: np.ndarray, max_distance: float
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of unit vector pairs that may be within ``max_distance``.

    All sketches must come from vectors of the same dimension.
    """
    encoded = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )
    errors = encoded[:, 0] * _ERROR_UNIT
    packed = encoded[:, 1:]
    unit_vectors = normalize_rows(
        np.hstack([packed >> 4, packed & 15]) - float(_MAX_QUANTIZED_VALUE)
    )
    thresholds = max_distance + np.add.outer(errors[left], errors[right])
    return (
        2 - 2 * unit_vectors[left] @ unit_vectors[right].T
        <= thresholds**2 + _ROUNDING_TOLERANCE
    )
