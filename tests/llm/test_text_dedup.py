import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roomtide.llm import queries, text_dedup
from roomtide.llm.minhash import BATCH_SIZE, MinHash
from roomtide.llm.text_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    add_conflicting_columns,
    apply_random_edits,
    generate_text,
    reference_connected_components,
    texts,
    tokenize,
)
from tests.support import to_multiset, get_sample_data_dir


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = tokenize(text)
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def brute_force_deduplicate(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and (overlap := len(set_a & set_b))
        and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap)
    ]
    roots = reference_connected_components(dict(rows), edges)
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "block_load", [text_dedup.BLOCK_LOAD, 10 * text_dedup.MIN_LOAD]
)
def test_groups_match_brute_force(spark, monkeypatch, block_load):
    monkeypatch.setattr(text_dedup, "BLOCK_LOAD", block_load)
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(120)
    ]
    borderline_texts = [
        apply_random_edits(generate_text(2, 200), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    transitive_chain = [
        make_numbered_words(start, start + 100) for start in range(0, 400, 8)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 70)} {generate_text(seed, 12)}" for seed in range(10, 90)
    ]
    input_texts = (
        near_duplicates
        + borderline_texts
        + transitive_chain
        + shared_prefix_texts
        + [generate_text(4)] * 50
    )
    rows = list(
        zip(
            np.random.default_rng(0).permutation(len(input_texts)).tolist(), input_texts
        )
    )
    assert to_multiset(find_near_duplicate_groups(texts(spark, rows))) == to_multiset(
        brute_force_deduplicate(rows, 5)
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (6, "a\tB "),
        (7, "b a"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (None, "a b"),
        (None, None),
        (-(2**63), "x x x x x x x"),
    ]
    rows += [
        (2**63 - 1, "x x x x x"),
        (10, long_text),
        (11, apply_random_edits(long_text, 0, 100)),
    ]
    rows += [
        (12, f"{long_text} {generate_text(2, 100_000)}"),
        (13, "twice"),
        (13, "twice"),
        (13, "b a"),
    ]
    # Sets of 100, 80 and 63 shingles: 80/100 is exactly at the Jaccard threshold, 63/80 just below it.
    rows += [
        (20, make_numbered_words(0, 104)),
        (21, make_numbered_words(0, 84)),
        (22, make_numbered_words(0, 67)),
    ]
    docs_df = add_conflicting_columns(texts(spark, rows))
    actual = to_multiset(find_near_duplicate_groups(docs_df))
    assert actual == to_multiset(brute_force_deduplicate(rows, 5))
    assert {(21, 80, 20, False), (22, 63, 22, True), (None, 1, None, True)} <= set(
        actual
    )


def test_keeps_one_unmodified_row_per_group(spark):
    expected_rows = [
        (None, "a"),
        (None, "a"),
        (1, generate_text(1)),
        (3, None),
        (4, "b"),
        (5, None),
    ]
    duplicate_rows = [
        (1, generate_text(1)),
        (2, apply_random_edits(generate_text(1), 0, 1)),
        (3, None),
        (4, "c"),
    ]
    docs_df = add_conflicting_columns(texts(spark, expected_rows + duplicate_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected_rows
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(texts(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.001")
    rows = queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert to_multiset(queries.deduplicate_documents(spark, data_dir)) == to_multiset(
        brute_force_deduplicate(rows, 4)
    )


def test_pruning_bounds_respect_configured_miss_probability():
    minhash, match_prob = MinHash(), 0.8 + 0.2 / 256
    prune_prob = sum(
        math.comb(n, m) * match_prob**m * (1 - match_prob) ** (n - m)
        for n, min_matches in zip(
            range(BATCH_SIZE, minhash.hashes + 1, BATCH_SIZE), minhash.min_matches
        )
        for m in range(min_matches)
    )
    assert (
        prune_prob + (1 - 0.8**minhash.band_size) ** minhash.bands
        <= minhash.miss_probability
    )


@pytest.mark.parametrize("shared, surviving", [(80, 1), (40, 0)])
def test_signatures_estimate_jaccard_and_prune_dissimilar_pairs(shared, surviving):
    minhash = MinHash(shingle_words=1)
    starts = range(0, 100_000, 100)
    paired_texts = [
        make_numbered_words(start, start + length)
        for start in starts
        for length in (100, shared)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(paired_texts)))
    left_indices = np.arange(0, len(paired_texts), 2)
    estimates = (signatures[left_indices] == signatures[left_indices + 1]).mean(axis=1)
    jaccard = shared / 100
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    assert estimates.var() == pytest.approx(
        jaccard * (1 - jaccard) / minhash.hashes, rel=0.2
    )
    assert len(
        minhash.survivors(signatures, left_indices, left_indices + 1)
    ) == surviving * len(left_indices)
