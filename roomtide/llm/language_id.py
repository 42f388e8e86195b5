"""Language identification by cross-parsing entropy.

Based on Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993). A text
is parsed into the longest phrases that occur in a sample of each language. Encoding a phrase takes
more bits for a larger sample, so phrase counts are weighted by that cost. The language with the
lowest total cost is predicted.
"""

import math
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnotnull,
    lit,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from roomtide.llm.arrays import lengths_to_offsets
from roomtide.llm.rows import unwrap_rows, wrap_rows
from roomtide.llm.suffix_automaton import SuffixAutomaton
from roomtide.llm.tasks import Columns, map_chunks, with_computed_columns
from roomtide.llm.words import sanitize_text

UNDETERMINED = "und"
# Each language's sample consists of passages of this size. They come from a few documents in each
# of several hash buckets, so no single task has to rank all documents of a common language.
PASSAGE_BYTES = 256
LOTS, DOCUMENTS_PER_LOT = 500, 2

_LETTER = regex.compile(r"\p{L}")
_TEXT_END, _SPACE = 0, 32
# This byte never occurs in UTF-8, so matches cannot cross passage boundaries.
_PASSAGE_SEPARATOR = b"\xff"
_AUTOMATON_SCHEMA = "alphabet array<int>, cells array<int>, targets array<int>"


@dataclass(frozen=True)
class Language:
    name: str
    sample_bytes: int
    automaton: SuffixAutomaton

    @property
    def bits_per_phrase(self) -> float:
        """Bits needed to encode a phrase as a sample offset or one of 256 literal bytes."""
        return math.log2(self.sample_bytes + 256)


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[Language, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_bytes=1 << 16,
        text_column="text",
        language_column="lang",
    ) -> "LanguageIdentifier":
        """Train on at most ``sample_bytes`` of labelled text per language.

        The model uses about 20 bytes per sampled byte. Rows with a null language or no letters are
        ignored, and texts are deduplicated. Sampling is based on text hashes, so the same rows
        always produce the same model.
        """
        language = col(language_column).cast("string")
        labelled = docs.select(
            language.alias("lang"), sanitize_text(text_column).alias("text")
        )
        labelled = labelled.filter(
            isnotnull("lang") & col("text").rlike(_LETTER.pattern)
        )
        labelled = labelled.withColumn("draw", xxhash64("text"))
        bucket_window = Window.partitionBy("lang", pmod("draw", lit(LOTS))).orderBy(
            "draw"
        )
        sampled_keys = _take_distinct_per_group(
            labelled.select("lang", "draw"), bucket_window, DOCUMENTS_PER_LOT
        )
        texts = labelled.join(broadcast(sampled_keys), ["lang", "draw"]).select(
            "lang", "text"
        )

        passages = map_chunks(
            texts.distinct(), _split_passages, "lang string, passage binary"
        )
        passage_count = max(1, sample_bytes // (PASSAGE_BYTES + 1))
        language_window = Window.partitionBy("lang").orderBy(xxhash64("passage"))
        samples = (
            _take_distinct_per_group(passages, language_window, passage_count)
            .groupBy("lang")
            .agg(sort_array(collect_list("passage")).alias("passages"))
            .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        automata = map_chunks(
            samples, _build_automata, f"lang string, size int, {_AUTOMATON_SCHEMA}"
        )
        languages = [
            Language(
                name.as_py(), size.as_py(), SuffixAutomaton(*map(_as_numpy, fields))
            )
            for name, size, *fields in zip(*automata.toArrow().sort_by("lang").columns)
        ]
        return cls(tuple(languages))

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, and its ``entropy`` in bits per byte.

        The score is the predicted language's softmax probability, where each extra phrase divides
        a language's odds by e. Ties are broken by language name. The result is ``und`` with score 0
        and null entropy if the text is null or has no letters, or if the model has no languages.
        Each row is classified independently, without truncation. Existing columns with the same
        names are replaced, and empty input produces empty output.
        """
        schema = "lang_pred string, score double, entropy double"
        return with_computed_columns(
            docs, sanitize_text(text_column), self._judge, schema
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the unchanged rows whose language is identified with at least ``min_score``."""
        predictions = self.identify(wrap_rows(docs, text=col(text_column)))
        is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return unwrap_rows(predictions.filter(is_confident))

    def _judge(self, values: pa.Array) -> Columns:
        texts = values.to_pylist()
        if not self.languages:
            count = len(texts)
            return {
                "lang_pred": [UNDETERMINED] * count,
                "score": [0.0] * count,
                "entropy": [None] * count,
            }
        text_bytes = np.frombuffer(normalize_texts(texts), np.uint8)
        ends = np.flatnonzero(text_bytes == _TEXT_END)
        costs = np.array([language.bits_per_phrase for language in self.languages])
        bits = np.empty((len(costs), len(texts)))
        for i, language in enumerate(self.languages):
            phrases_before = np.searchsorted(
                language.automaton.phrase_starts(text_bytes), ends
            )
            bits[i] = costs[i] * (np.diff(phrases_before, prepend=-1) - 1)

        min_bits = bits.min(axis=0)
        score = 1 / np.exp((min_bits - bits) / costs.mean()).sum(axis=0)
        has_no_letters = np.array([_LETTER.search(text) is None for text in texts])
        names = pa.array(
            [*(language.name for language in self.languages), UNDETERMINED]
        )
        return {
            "lang_pred": names.take(
                np.where(has_no_letters, len(costs), bits.argmin(axis=0))
            ),
            "score": np.where(has_no_letters, 0.0, score),
            "entropy": pa.array(
                min_bits / (np.diff(ends, prepend=-1) - 1), mask=has_no_letters
            ),
        }


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lower case and the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    for run in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        table[run.start() : run.end()] = np.arange(run.start(), run.end())
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


def normalize_texts(texts: list[str]) -> bytes:
    """Encode each text as null-terminated UTF-8, with lower-case words between single spaces."""
    padded = "".join(f" {text}  " for text in texts)
    code_points = _build_case_folding_table().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    code_points[lengths_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = (
        _TEXT_END
    )
    is_space = code_points == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    return code_points[~is_repeated_space].tobytes().decode("utf-32-le").encode()


def _take_distinct_per_group(
    df: DataFrame, window: WindowSpec, limit: int
) -> DataFrame:
    row_num = row_number().over(window)
    return (
        df.distinct()
        .withColumn("place", row_num)
        .filter(col("place") <= limit)
        .drop("place")
    )


def _split_passages(chunk: pa.RecordBatch) -> Columns:
    texts = normalize_texts(chunk["text"].to_pylist()).split(bytes([_TEXT_END]))
    languages, passages = [], []
    for language, text in zip(chunk["lang"].to_pylist(), texts):
        for start in range(0, len(text), PASSAGE_BYTES):
            languages.append(language)
            passages.append(text[start : start + PASSAGE_BYTES])
    return {"lang": languages, "passage": passages}


def _build_automata(chunk: pa.RecordBatch) -> Columns:
    samples = [
        _PASSAGE_SEPARATOR.join(passages) for passages in chunk["passages"].to_pylist()
    ]
    automata = [vars(SuffixAutomaton.of(sample)) for sample in samples]
    fields = {name: [automaton[name] for automaton in automata] for name in automata[0]}
    return {
        "lang": chunk["lang"],
        "size": [len(sample) for sample in samples],
        **fields,
    }


def _as_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy()
