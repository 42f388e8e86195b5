import math
from collections import Counter

import numpy as np
import pytest
import regex

from roomtide.llm import queries
from roomtide.llm.block_max import ShardSearcher
from roomtide.llm.search import SHARD_DOCS, SearchIndex
from tests.llm.corpus import (
    add_conflicting_columns,
    write_test_tables,
    generate_text,
    texts,
)
from tests.support import get_sample_data_dir


def terms(text: str | None) -> Counter:
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    term_freqs = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None]
    mean_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    hits = []
    for query_id, text in sorted(query_rows):
        query_terms, candidates = terms(text).keys(), []
        for doc_id, tf in term_freqs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
            term_scores = [
                idf[t] * tf[t] * 2.2 / (tf[t] + length_norm) for t in query_terms & tf
            ]
            candidates += [(-math.fsum(term_scores), doc_id)] * bool(term_scores)
        top_k = enumerate(sorted(candidates)[:k], 1)
        hits += [
            (query_id, rank, doc_id, pytest.approx(-neg_score))
            for rank, (neg_score, doc_id) in top_k
        ]
    return hits


def collect_hits(hits_df) -> list[tuple]:
    return sorted(map(tuple, hits_df.collect()))


@pytest.mark.parametrize("shard_count", [1, 20])
def test_hits_match_brute_force_bm25(spark, tmp_path, shard_count):
    docs = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 150, "bb" if doc_id % 4 else "aa"))
        for doc_id in range(1200)
    ]
    docs += [(doc_id, docs[70][1]) for doc_id in range(-30, 0)]
    query_rows = [*docs[:1200:35], (5000, "ka"), (5001, "Berg, ÖR!")]
    SearchIndex.build(
        texts(spark, docs).repartition(shard_count), str(tmp_path / "index")
    )
    index = SearchIndex.open(spark, str(tmp_path / "index"))
    hits_df = index.search(texts(spark, query_rows), k=7, id_column="doc_id")
    assert index.shards.count() == shard_count
    assert collect_hits(hits_df) == brute_force_search(docs, query_rows, 7)


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 300_000)} needle"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "ka hay"),
        (5, "ka hay"),
        (None, "hay"),
    ]
    query_rows = [(1, None), (2, ""), (3, "needle"), (4, long_text), (5, "unheard")]
    duplicate_or_null_id_queries = [(6, "hay hay"), (6, "needle hay"), (None, "hay")]
    index = SearchIndex.build(add_conflicting_columns(texts(spark, docs)))
    hits_df = index.search(
        add_conflicting_columns(
            texts(spark, query_rows + duplicate_or_null_id_queries)
        ),
        id_column="doc_id",
    )
    assert collect_hits(hits_df) == brute_force_search(
        docs, [*query_rows, (6, "hay needle")], 10
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "no query", None, None)], [(0, None, None, None)]]
)
def test_returns_no_hits_for_missing_or_empty_queries(spark, tmp_path, docs):
    data_dir = write_test_tables(tmp_path, documents=docs)
    assert queries.find_related_documents(spark, data_dir).collect() == []


def test_hits_match_brute_force_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = queries.read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    query_rows = [doc for doc in docs if doc.doc_id % 50 == 0]
    assert collect_hits(
        queries.find_related_documents(spark, data_dir)
    ) == brute_force_search(docs, query_rows, 10)


def test_block_max_prunes_documents_that_list_max_cannot():
    """Every document contains both terms and is therefore a pivot, but only one block has high scores."""
    impacts = np.random.default_rng(0).uniform(0.5, 1, (2, 6400))
    impacts[:, 3200:3232] += 1
    doc_ids = np.arange(6400)
    searcher = ShardSearcher(
        doc_ids, np.array([6400, 6400]), np.tile(doc_ids, 2), impacts.ravel()
    )
    hit_ids, _ = searcher.top(np.array([0, 1]), np.array([1e9, 1e9]), 10, threshold=1)
    assert hit_ids.tolist() == np.argsort(-impacts.sum(axis=0))[:10].tolist()
    assert searcher.documents_scored < 100


def test_long_queries_skip_most_postings_and_return_exact_top_k():
    """Terms follow Zipf's law, document lengths vary, and each query has all terms of one document."""
    rng = np.random.default_rng(0)
    doc_lengths = np.sort(rng.lognormal(-0.5, 1, 4001))
    term_doc_mask = (
        rng.random((2000, 4001)) < 25 * doc_lengths / np.arange(40, 2040)[:, None]
    )
    impacts = term_doc_mask * rng.uniform(0.5, 2, term_doc_mask.shape)
    doc_freqs = term_doc_mask.sum(axis=1)
    doc_ids = np.arange(4001)
    weights = 2.0**32 * np.log(len(doc_ids) / doc_freqs)
    searcher = ShardSearcher(
        doc_ids, doc_freqs, term_doc_mask.nonzero()[1], impacts[term_doc_mask]
    )
    search_queries = [
        np.flatnonzero(term_doc_mask[:, doc_id]) for doc_id in doc_ids[500::500]
    ]
    for term_ids in search_queries:
        scores = np.rint(impacts[term_ids] * weights[term_ids, None]).sum(axis=0)
        expected_ids = np.argsort(-scores)[:10]
        for threshold in (1, scores[expected_ids[-1]]):
            hit_ids, hit_scores = searcher.top(
                term_ids, weights[term_ids], 10, threshold
            )
            assert (hit_ids.tolist(), hit_scores.tolist()) == (
                expected_ids.tolist(),
                scores[expected_ids].tolist(),
            )
    assert searcher.postings_read < 0.06 * 2 * sum(
        doc_freqs[term_ids].sum() for term_ids in search_queries
    )
    assert searcher.documents_scored < 0.1 * 2 * len(search_queries) * len(doc_ids)


def test_shards_from_one_partition_are_written_to_separate_files(spark):
    docs_df = spark.range(0, 2 * SHARD_DOCS, 1, 1).selectExpr(
        "id AS doc_id", "'ka' AS text"
    )
    shards_df = SearchIndex.build(docs_df).shards
    assert len(shards_df.inputFiles()) == shards_df.count() == 2
