import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import floor, lit, repeat, sqrt

from roomtide.llm import linking, rows
from roomtide.llm.arrays import pack_arrays, run_offsets, sum_by, unpack
from roomtide.llm.tasks import limit_batch_bytes, map_batches, map_groups
from roomtide.llm.words import hash_words, split_words
from roomtide.session import configured
from tests.llm.corpus import reference_connected_components, tokenize
from tests.support import create_dataframe


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1))
def test_pack_unpack_round_trip(lists):
    packed = pack_arrays(*(np.array(values, np.int64) for values in lists))
    assert [values.tolist() for values in unpack(packed)] == lists


@given(
    st.lists(
        st.tuples(*[st.sampled_from([-(2**63), -1, 0, 1, 2**30 - 1, 2**30, 2**62])] * 2)
    )
)
def test_sum_by_aggregates_and_sorts_small_and_large_composite_keys(pairs):
    first, second = np.array(pairs, np.int64).reshape(-1, 2).T
    first, second, counts = sum_by([first, second], [np.ones_like(first)])
    assert list(zip(zip(first, second), counts)) == sorted(Counter(pairs).items())


@given(st.lists(st.text("aBÉ \t\n\v\f\r\x1c\xa0\0"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    result = split_words(pa.array(["skipped", *texts])[1:])
    words = pa.ListArray.from_arrays(
        result.offsets, result.vocabulary.take(result.codes)
    )
    assert words.to_pylist() == [tokenize(text) for text in texts]


@given(
    st.lists(
        st.lists(st.sampled_from([*"aAÉ \n\v\x1c\0", "x" * 7, "X" * 23])), min_size=1
    )
)
def test_hashes_map_one_to_one_to_words(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert np.diff(offsets).tolist() == [len(tokenize(text)) for text in texts]
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_word_hash_depends_on_every_byte():
    variants = ["a" * position + "\0" + "a" * 70 for position in range(70)]
    words = {word[:length] for word in variants for length in range(1, 70)}
    hashes, _ = hash_words(pa.array([" ".join(words)]))
    assert len(set(hashes)) == len(words)


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    def count_group_rows(chunk):
        keys = chunk["key"].to_numpy()
        offsets = run_offsets(keys)
        return {"key": keys[offsets[:-1]], "size": np.diff(offsets)}

    keys_df = spark.range(400).select(floor(sqrt("id")).alias("key"))
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        result_rows = map_groups(
            keys_df, ["key"], count_group_rows, "key long, size long"
        ).collect()
    assert sorted(map(tuple, result_rows)) == [(key, 2 * key + 1) for key in range(20)]


def test_first_batch_byte_limit_applies_without_dropping_rows(spark):
    def count_batch_rows(batches):
        return ({"rows": [len(batch)]} for batch in batches)

    session = spark.newSession()
    limit_batch_bytes(session, 10_000)
    limit_batch_bytes(session, 1_000_000)
    texts_df = session.range(0, 200, 1, 1).select(repeat(lit("x"), 1000))
    batch_sizes = [
        row.rows
        for row in map_batches(texts_df, count_batch_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 11


def test_component_roots_match_reference_when_edges_span_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 25)
    chain = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_rows = linking.find_component_roots(
        create_dataframe(spark, edges * 2, "a long, b long")
    ).collect()
    assert sorted(map(tuple, result_rows)) == sorted(
        item for item in roots.items() if len(set(item)) > 1
    )


def test_undersized_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(rows, "FILTER_WORDS", 8)
    keys_df = spark.range(2000)
    flagged_df = rows.flag_possible_matches(
        keys_df, "id", keys_df.filter("id % 20 = 0")
    ).filter("maybe_listed")
    flagged_ids = {row.id for row in flagged_df.collect()}
    assert flagged_ids >= set(range(0, 2000, 20))
    assert len(flagged_ids) < 600
