"""Encode texts to token ids and decode them using byte-level BPE files from ``tokenizers``.

The file's normalizer and pre-tokenizer split text into pieces (pre-tokens), which ``PrefixEncoder``
converts to ids. Each chunk of texts is first split into segments at guaranteed piece boundaries, so
each distinct segment is encoded only once. No shuffle is needed.
"""

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from roomtide.llm.arrays import lengths_to_offsets
from roomtide.llm.bpe import PrefixEncoder
from roomtide.llm.tasks import Columns, with_computed_columns
from roomtide.llm.words import Words, sanitize_text

# Encoding and decoding use dozens of times the text size in memory.
TEXT_CHUNK_BYTES = 1 << 20

_WHITESPACE_BYTES = list(b" \t\n\v\f\r")
# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [*_WHITESPACE_BYTES, *b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"]
# Pieces never contain this character, so it distinguishes special tokens from pieces.
_SPECIAL_TOKEN_MARKER = " "
_PUNCTUATION = b",.;:!?"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A supported pre-tokenizer must produce the same pieces for this text as for its segments.
_PROBE_TEXT = " It's 1984,  a\tb.\n\nNew line:\r\nÉté! (x) \n y?\nz  "


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_column="text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and, if ``with_decoded`` is set, the round-tripped ``decoded_text``.

    The ids match ``tokenizers`` output without added special tokens, truncation or padding; special
    tokens that appear in the text are recognised. A null text is treated as empty and has no ids.
    Rows are encoded independently, with no limit on text or word length. Existing columns with the
    same names are replaced, and empty input returns an empty DataFrame. The tokenizer file is read
    once, on the driver.
    """
    codec = TokenizerCodec(Path(tokenizer_file).read_bytes())

    def encode(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return {"token_ids": ids} | (
            {"decoded_text": codec.decode(ids)} if with_decoded else {}
        )

    schema = "token_ids array<int>" + (", decoded_text string" if with_decoded else "")
    return with_computed_columns(
        docs, sanitize_text(text_column), encode, schema, TEXT_CHUNK_BYTES
    )


def decode_ids(
    docs: DataFrame, tokenizer_file: str | Path, ids_column="token_ids"
) -> DataFrame:
    """Add ``decoded_text``, matching ``tokenizers`` output with special tokens included.

    If the file defines no decoder, tokens are joined with spaces. A null list is treated as empty,
    and null or unknown ids are skipped.
    """
    codec = TokenizerCodec(Path(tokenizer_file).read_bytes())
    ids = coalesce(col(ids_column).cast("array<long>"), array())

    def decode(id_lists: pa.ListArray) -> Columns:
        return {"decoded_text": codec.decode(id_lists)}

    return with_computed_columns(docs, ids, decode, "decoded_text string")


class TokenizerCodec:
    """Arrow encoder and decoder for a tokenizer file. Each task gets a copy with empty caches."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        _check_supported(config)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )

        empty_vocab_config = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._learn_plain_words()
        self._learn_spellings(
            model["vocab"] | self._specials, as_bytes=bool(config["decoder"])
        )

        segments = self._segments(pa.array([_PROBE_TEXT]))[0].as_py()
        if list(chain.from_iterable(map(self._pieces, segments))) != self._pieces(
            _PROBE_TEXT
        ):
            raise ValueError(
                "the pre-tokenizer makes pieces that reach across white space"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = Words.from_lists(self._segments(texts))
        parts = map(self._parts, segments.vocabulary.to_numpy(zero_copy_only=False))
        pieces = Words.from_lists(pa.array(parts, pa.list_(pa.string())))
        tokens = segments.replaced(pieces.replaced(self._tokens(pieces.vocabulary)))
        return pa.ListArray.from_arrays(tokens.offsets, tokens.codes)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_indices = np.flatnonzero((ids < 0) | (ids >= len(self._spellings)))
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        tokens = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets),
            self._spellings.take(np.delete(ids, unknown_indices)),
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in joined]

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._pre_tokenize(self._normalize(text))]

    def _learn_plain_words(self) -> None:
        """Build a per-character fast path for Latin-letter words, which form a single piece."""
        char_map = {letter: self._pieces(letter) for letter in _LATIN_LETTERS}
        char_map = {
            letter: pieces[0] for letter, pieces in char_map.items() if len(pieces) == 1
        }
        self._is_plain_word = re.compile(f" ?[{''.join(char_map)}]+").fullmatch
        self._plain_spelling = str.maketrans(
            char_map | {" ": self._pieces(" a")[0][:-1]}
        )

    def _learn_spellings(self, vocab: dict[str, int], as_bytes: bool) -> None:
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        token_bytes = [
            (
                token.translate(byte_decoder).encode("latin-1")
                if as_bytes and token not in self._specials
                else token.encode()
            )
            for token in sorted(vocab, key=vocab.get)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._separator = b"" if as_bytes else b" "

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        """Split at the last whitespace before a word, and between a letter and punctuation."""
        content = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(content, np.uint8)

        def match_bytes(values) -> np.ndarray:
            lookup_table = bytes(byte in values for byte in range(256))
            return np.frombuffer(content.translate(lookup_table), bool)

        specials = [token.encode() for token in self._specials]
        starts_word = ~match_bytes(
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in specials)]
        )
        starts_word[text_offsets[text_offsets < len(data)]] = False
        is_last_whitespace = match_bytes(_WHITESPACE_BYTES)[:-1] & starts_word[1:]
        is_punctuation = match_bytes(set(_PUNCTUATION) - set(b"".join(specials)))

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[:-2] |= is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & (data[:-1] != ord(" "))
        is_boundary[1:-1] |= (
            match_bytes(range(ord("a"), ord("z") + 1))[:-1] & is_punctuation[1:]
        )
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), segments
        )

    def _parts(self, segment: str) -> tuple[str, ...]:
        """Split a segment into pieces and marker-prefixed special tokens."""
        if self._is_plain_word(segment):
            return (segment.translate(self._plain_spelling),)
        parts = []
        for text in self._special.split(segment):
            parts += (
                [_SPECIAL_TOKEN_MARKER + text]
                if text in self._specials
                else self._pieces(text)
            )
        return tuple(parts)

    def _tokens(self, parts: pa.Array) -> Words:
        """Encode pieces and special tokens as token ids.

        A special token is encoded as a one-letter placeholder, then overwritten with its own id.
        """
        marked = pa.array(
            [_SPECIAL_TOKEN_MARKER + text for text in self._specials], pa.string()
        )
        special_ids = pa.array(self._specials.values(), pa.int32()).take(
            pc.index_in(parts, marked)
        )
        is_special = special_ids.is_valid().to_numpy(zero_copy_only=False)
        pieces = np.where(is_special, "x", parts.to_numpy(zero_copy_only=False))
        ids, offsets = self._encoder.encode(pieces)
        ids[offsets[:-1][is_special]] = special_ids.drop_null()
        return Words(self._spellings, ids, offsets)


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE is supported")
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if any(
        byte + end not in model["vocab"]
        for byte in ByteLevel.alphabet()
        for end in suffixes
    ):
        raise ValueError("the vocabulary lacks a token for some bytes")
    unsupported = [
        *(
            (model, name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        (last_step, "add_prefix_space"),
    ]
    for token in config["added_tokens"]:
        unsupported += [
            (token, name) for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if not re.fullmatch(r"[^\w\s]\S*", token["content"]):
            raise ValueError(
                f"the added token {token['content']!r} could be part of a word"
            )
    if enabled := sorted({name for section, name in unsupported if section.get(name)}):
        raise ValueError(f"unsupported tokenizer options: {', '.join(enabled)}")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {config['decoder']['type']}")
