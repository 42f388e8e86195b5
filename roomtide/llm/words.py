"""Vectorized word tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from roomtide.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets, mix64

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[^\pL\pM\pN]+"
# Words up to this many bytes use vectorized hashing in 8-byte blocks; longer ones use a loop.
_SHORT_WORD_LIMIT = 48
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: str) -> Column:
    """Prepare text for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: str) -> Column:
    return zeroifnull(regexp_count(column, lit(WORD_PATTERN))).cast("long")


@dataclass(frozen=True)
class Words:
    """A batch of dictionary-encoded texts. Text i is ``codes[offsets[i]:offsets[i + 1]]``.

    Codes index into ``vocabulary``, so each distinct word is processed only once.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of tokens, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        offsets -= np.searchsorted(empty_indices, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64).view(np.int64)

    def replaced(self, replacements: "Words") -> "Words":
        """Expand each word using ``replacements``, which has one text per vocabulary entry."""
        lengths = replacements.lengths[self.codes]
        codes = replacements.codes[
            concat_ranges(replacements.offsets[self.codes], lengths)
        ]
        return Words(
            replacements.vocabulary, codes, lengths_to_offsets(lengths)[self.offsets]
        )

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Return the distinct words of each text and their term frequencies."""
        vocab_size = max(len(self.vocabulary), 1)
        text_starts = np.arange(len(self.offsets)) * vocab_size
        keys = np.sort(np.repeat(text_starts[:-1], self.lengths) + self.codes)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(keys, text_starts)
        return Words(self.vocabulary, keys % vocab_size, offsets), np.diff(runs)


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lowercasing ASCII letters only."""
    return Words.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a signed 64-bit hash of each full ``split_words`` token, and the text offsets.

    Operates on raw bytes without building a vocabulary, which is several times faster.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *lowercased, b" " * 8])
    byte_values = np.frombuffer(buffer, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    hashes = mix64(
        uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    )
    hashes += lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_LIMIT, 8):
        remaining = lengths[pending] - offset
        block = uint64_windows[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + lengths[index]]
        )

    text_starts = lengths_to_offsets([len(text) + 1 for text in lowercased])
    return hashes.view(np.int64), np.searchsorted(starts, text_starts)


def split_terms(texts: pa.Array, keep_symbols: bool = False) -> Words:
    """Split into lowercase alphanumeric terms, optionally keeping runs of symbols as terms."""
    words = split_words(texts)
    replacement = r" \0 " if keep_symbols else " "
    delimited = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), _SYMBOLS_PATTERN, replacement
    )
    return words.replaced(Words.from_lists(pc.ascii_split_whitespace(delimited)))
