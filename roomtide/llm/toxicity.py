"""Multi-label toxicity classification with a chain of linear classifiers.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2009). Each category has a
logistic regression over the text's features and the probabilities of all earlier categories.
Training uses out-of-fold probabilities, so that later classifiers do not overestimate how reliable
earlier ones are on unseen texts.

A lexical feature ("cue") is a word, a run of symbols or a prefix of either, selected because it is
more frequent in a category than outside it. The classifiers use each feature's count and density.
Feature weights are non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    exists,
    isnotnull,
    lit,
    log,
    posexplode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.numbers import any_of, is_above
from roomtide.llm.arrays import lengths_to_offsets
from roomtide.llm.logistic import SparseRows, fit_logistic, sigmoid
from roomtide.llm.rows import unwrap_rows, wrap_rows
from roomtide.llm.tasks import Columns, map_chunks, with_computed_columns, workspace
from roomtide.llm.words import Words, split_terms, sanitize_text

# Prefix lengths used for candidate features. Prefixes match inflected forms of a known word.
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio for feature selection; reached by chance about 1 in 10,000 times.
MIN_LIKELIHOOD_RATIO = 7.0
# Added to the word count when computing densities, to smooth them for very short texts.
_PADDING_WORDS = 50
_INTERCEPT_PENALTY = 0.01


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` feature rows are held in memory."""

    max_examples: int = 20_000
    cues_per_category: int = 500
    folds: int = 5
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityChain:
    """A chain with per-category ``weights`` for the features, intercept and earlier categories."""

    categories: tuple[str, ...]
    cues: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
        text_column: str = "text",
        id_column: str = "doc_id",
    ) -> "ToxicityChain":
        """Fit one classifier per category, in order, from the matching 0/1 columns of ``labels``.

        Labelled documents are sampled by a hash of the id. A null label excludes a row from that
        category only; a null id excludes it from all. Duplicate ids resolve to the maximum label
        and the minimum text. A category with no positive examples always gets a probability of 0.
        """
        with workspace(docs.sparkSession, "toxicity") as scratch:
            texts = docs.select(
                col(id_column).alias("id"), sanitize_text(text_column).alias("text")
            )
            targets = labels.groupBy(col(id_column).alias("id")).agg(
                F.array(*[F.max(_binary_label(name)) for name in categories]).alias(
                    "marks"
                )
            )
            examples = scratch.add(_sample_examples(texts, targets, config))
            schema = "cue string, positives array<long>, negatives array<long>"
            counts = scratch.add(
                _merge_feature_counts(
                    map_chunks(examples, _count_features, schema), categories
                )
            )
            cues = _select_top_features(
                counts, examples, len(categories), config.cues_per_category
            )
            schema = "found array<struct<cue int, count int>>, length long"
            extracted = with_computed_columns(
                examples, col("text"), partial(_extract_features, cues), schema
            )
            sample = extracted.drop("text").toArrow().sort_by("draw")

        extracted = sample["found"].combine_chunks()
        targets = sample["marks"].combine_chunks()
        features = _build_feature_matrix(
            extracted, sample["length"].to_numpy(), len(cues)
        )
        targets = (
            targets.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(categories))
        )
        folds = sample["draw"].to_numpy() % config.folds
        return cls(
            tuple(categories), cues, fit_chain(features, targets, folds, config.ridge)
        )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``p_<category>`` for each category, replacing any column of the same name.

        Each row is scored independently, without truncation. Null text is treated as empty and,
        like any text with no matching features, gets the base rates. Empty input returns no rows.
        """
        schema = ", ".join(f"`p_{name}` double" for name in self.categories)
        return with_computed_columns(
            docs, sanitize_text(text_column), self._probabilities, schema
        )

    def keep_harmless(
        self,
        docs: DataFrame,
        blocked_categories: Sequence[str],
        threshold=0.5,
        text_column="text",
    ) -> DataFrame:
        """Return the original rows that score below ``threshold`` in all ``blocked_categories``."""
        scored = self.predict(wrap_rows(docs, text=col(text_column)))
        is_toxic = any_of(
            col(f"`p_{name}`") >= threshold for name in blocked_categories
        )
        return unwrap_rows(scored.filter(~is_toxic))

    def _probabilities(self, texts: pa.Array) -> Columns:
        features = _build_feature_matrix(
            **_extract_features(self.cues, texts), cue_count=len(self.cues)
        )
        columns = {}
        for name, weights in zip(self.categories, self.weights):
            columns[f"p_{name}"] = probabilities = sigmoid(features.times(weights))
            features = features.with_column(probabilities)
        return columns


def fit_chain(
    features: SparseRows, targets: np.ndarray, folds: np.ndarray, ridge: float
) -> tuple[np.ndarray, ...]:
    """Fit each classifier's weights. ``targets`` has one column per category, NaN if unlabelled."""
    intercept_index = features.width - 1
    chain_weights = []

    def fit_classifier(labels: np.ndarray) -> np.ndarray:
        indices = np.arange(features.width)
        if not (labels == 1).any():
            return np.where(indices == intercept_index, -np.inf, 0.0)
        penalties = np.where(indices == intercept_index, _INTERCEPT_PENALTY, ridge)
        return fit_logistic(
            features, labels, penalties, np.where(indices < intercept_index, 0, -np.inf)
        )

    for labels in targets.T:
        chain_weights.append(fit_classifier(labels))
        if len(chain_weights) < targets.shape[1]:
            out_of_fold = np.zeros(features.height)
            for fold in np.unique(folds):
                held_out = folds == fold
                weights = fit_classifier(np.where(held_out, np.nan, labels))
                out_of_fold[held_out] = sigmoid(features.times(weights))[held_out]
            features = features.with_column(out_of_fold)
    return tuple(chain_weights)


def _binary_label(category: str) -> Column:
    return is_above(col(f"`{category}`").cast("double"), 0).cast("double")


def _sample_examples(
    texts: DataFrame, targets: DataFrame, config: TrainingConfig
) -> DataFrame:
    sampled = (
        targets.filter(exists("marks", isnotnull))
        .join(texts.select("id"), "id", "left_semi")
        .withColumn("draw", xxhash64(lit(config.seed), "id"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    examples = texts.join(broadcast(sampled), "id")
    return examples.groupBy("draw", "marks").agg(F.min("text").alias("text"))


def _candidate_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return prefixes of each length (null if too short), then whole words with a space suffix."""
    length = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater(length, n), pc.utf8_slice_codeunits(vocabulary, 0, n), None
        )
        for n in STEM_LENGTHS
    ]
    return [*stems, pc.binary_join_element_wise(vocabulary.cast(pa.string()), " ", "")]


def _terms_to_features(
    terms: Words, cues: pa.Array, feature_ids: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Return each text's distinct features and counts, given ids per term (-1 for no match)."""
    offsets = lengths_to_offsets((feature_ids >= 0).sum(axis=1))
    return terms.replaced(
        Words(cues, feature_ids[feature_ids >= 0], offsets)
    ).distinct()


def _extract_features(cues: Sequence[str], texts: pa.Array) -> Columns:
    terms = split_terms(texts, keep_symbols=True)
    selected = pa.array(cues, pa.string())
    feature_ids = [
        pc.index_in(candidates, selected).fill_null(-1)
        for candidates in _candidate_features(terms.vocabulary)
    ]
    features, counts = _terms_to_features(terms, selected, np.column_stack(feature_ids))
    entries = pa.StructArray.from_arrays([features.codes, counts], ["cue", "count"])
    return {
        "found": pa.ListArray.from_arrays(features.offsets, entries),
        "length": terms.lengths,
    }


def _build_feature_matrix(
    found: pa.ListArray, length: np.ndarray, cue_count: int
) -> SparseRows:
    """Build one row per text: each feature's log count and log percentage, plus an intercept."""
    feature_ids, counts = (field.to_numpy() for field in found.flatten().flatten())
    rows = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
    values = np.concatenate([counts, 100.0 * counts / (length[rows] + _PADDING_WORDS)])
    columns = np.concatenate([feature_ids, feature_ids + cue_count])
    features = SparseRows(
        np.tile(rows, 2), columns, np.log2(1 + values), len(found), 2 * cue_count
    )
    return features.with_column(np.ones(len(found)))


def _count_features(chunk: pa.RecordBatch) -> Columns:
    """Compute the document frequency of each candidate feature, by category and label."""
    terms = split_terms(chunk["text"], keep_symbols=True)
    candidates = [
        array.cast(pa.string()) for array in _candidate_features(terms.vocabulary)
    ]
    encoded = pa.concat_arrays(candidates).dictionary_encode()
    feature_ids = (
        encoded.indices.fill_null(-1).to_numpy().reshape(len(candidates), -1).T
    )
    features, _ = _terms_to_features(terms, encoded.dictionary, feature_ids)
    targets = (
        chunk["marks"].flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1)
    )

    def count_with_label(label: int) -> pa.Array:
        counts = [
            np.bincount(
                features.codes[np.repeat(mask, features.lengths)],
                None,
                len(features.vocabulary),
            )
            for mask in targets.T == label
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(counts).ravel(), len(counts)
        )

    positives = count_with_label(1)
    negatives = count_with_label(0)
    return {"cue": features.vocabulary, "positives": positives, "negatives": negatives}


def _merge_feature_counts(
    partial_counts: DataFrame, categories: Sequence[str]
) -> DataFrame:
    sums = [
        F.array(*[F.sum(col(name)[index]) for index in range(len(categories))]).alias(
            name
        )
        for name in ("positives", "negatives")
    ]
    return partial_counts.groupBy("cue").agg(*sums).filter(array_max("positives") > 1)


def _select_top_features(
    counts: DataFrame, examples: DataFrame, category_count: int, limit: int
) -> tuple[str, ...]:
    """Select each category's top ``limit`` positive predictors by Dunning's likelihood ratio."""

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        proportions = [
            (n, try_divide(n, positives + negatives)) for n in (positives, negatives)
        ]
        return sum(
            zeroifnull(count * log(proportion)) for count, proportion in proportions
        )

    labels = examples.select(posexplode("marks").alias("number", "mark"))
    totals = {
        row[:2]: row["count"]
        for row in labels.groupBy("number", "mark").count().collect()
    }
    selected = []
    for index in range(category_count):
        true_positives = col("positives")[index]
        false_positives = col("negatives")[index]
        positives, negatives = (lit(totals.get((index, label), 0)) for label in (1, 0))
        llr = (
            log_likelihood(true_positives, false_positives)
            + log_likelihood(positives - true_positives, negatives - false_positives)
            - log_likelihood(positives, negatives)
        )
        is_predictive = (true_positives * negatives > false_positives * positives) & (
            llr >= MIN_LIKELIHOOD_RATIO
        )
        selected.append(
            counts.filter(is_predictive).orderBy(llr.desc(), "cue").limit(limit)
        )
    return tuple(
        sorted({row.cue for row in reduce(DataFrame.union, selected).collect()})
    )
