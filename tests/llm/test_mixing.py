from collections import Counter

import pytest
from pyspark.sql.functions import col, log

from roomtide.llm import queries
from roomtide.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_quality,
    explode_epochs,
)
from roomtide.llm.rows import uniform
from tests.llm.corpus import (
    add_conflicting_columns,
    write_test_tables,
    generate_text,
    uses_python_workers,
    texts,
    tokenize,
)
from tests.support import NAN, to_multiset, create_dataframe

SIZED_DOCS_SCHEMA = "doc_id long, source string, length long, worth double"
WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        rate = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        targets = {source: rate * weights[source] for source in uncapped}
        if not (
            over_cap := [
                source for source in uncapped if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped
        capped |= {source: 2 * sizes[source] for source in over_cap}


def mix(spark, rows, weights, **options):
    docs_df = create_dataframe(spark, rows, SIZED_DOCS_SCHEMA)
    return mix_sources(
        docs_df,
        create_dataframe(spark, weights, WEIGHTS_SCHEMA),
        "length",
        "worth",
        **options,
    )


def test_targets_are_redistributed_and_met_within_half_a_document(spark, tmp_path):
    source_names = ["B", "a", "b", "hot", "é", "～", "\U0001f600", None]
    sources = source_names + ["hot"] * 6 + ["é", None]
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 40),
            "aa",
            sources[doc_id % len(sources)],
        )
        for doc_id in range(900)
    ]
    rows += [(None, None, None, "a"), (1000, "a\xa0b\vc", None, "b"), rows[5]]
    result_df = queries.mix_documents(
        spark, write_test_tables(tmp_path, documents=rows)
    )
    result_rows = result_df.collect()

    assert to_multiset((row.doc_id, row.size) for row in result_rows) == to_multiset(
        (doc_id, len(tokenize(text))) for doc_id, text, *_ in rows
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    source_by_id = {row[0]: row[3] for row in rows}
    for row in result_rows:
        source_sizes[source_by_id[row.doc_id]] += row.size
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    targets = redistribute_budget(
        source_sizes, dict(zip(source_names, [5, 2, 1] * 3)), 1.5 * source_sizes.total()
    )
    for row in result_rows:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.copies - int(row.target // row.source_size) in (0, 1)
        assert row.taken == row.copies * row.size <= 2 * row.size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 20 for source in source_names
    )
    assert not uses_python_workers(result_df)


def test_samples_in_exponential_key_order_and_prefers_high_quality(spark):
    rows = [(doc_id, "s", 1, 4.0 if doc_id % 2 else 1.0) for doc_id in range(4000)]
    mixed_df = mix(spark, rows, [("s", 1.0)], budget_share=1.1)
    result_rows = mixed_df.orderBy(-log(uniform(0, "doc_id")) / col("worth")).collect()
    assert [row.copies for row in result_rows] == [2] * 400 + [1] * 3600
    assert 290 < sum(row.doc_id % 2 for row in result_rows[:400]) < 345
    assert to_multiset(
        mix(spark, rows[::-1], [("s", 1.0)], budget_share=1.1)
    ) == to_multiset(mixed_df)


def test_budget_cutoff_applies_within_large_group_of_duplicates(spark):
    mixed_df = mix(
        spark, [(None, None, 10, 1.0)] * 1000, [(None, 1.0)], budget_share=1.25
    )
    assert to_multiset(explode_epochs(mixed_df).select("epoch")) == {
        (1,): 1000,
        (2,): 250,
    }


def test_handles_edge_case_weights_sizes_and_quality_scores(spark):
    rows = [
        (1, "s", 10, None),
        (2, "s", 10, NAN),
        (3, "s", 10, -1.0),
        (4, "s", 10, 1e-9),
    ]
    rows += [(5, "unlisted", 60, 1.0), (6, "nil", None, 1.0), (7, "nil", -3, 1.0)]
    weights = [("s", 1.0), ("s", 1.0), ("nil", 5.0), ("unlisted", NAN), ("absent", 9.0)]
    result_df = mix(spark, rows, weights, budget_share=0.1).select(
        "doc_id", "target", "taken"
    )
    unsampled_rows = [(doc_id, 10.0, 0) for doc_id in (1, 2, 3)] + [
        (doc_id, 0.0, 0) for doc_id in (5, 6, 7)
    ]
    assert to_multiset(result_df) == to_multiset([(4, 10.0, 10), *unsampled_rows])


def test_preserves_conflicting_columns_and_caps_copies_for_oversized_budget(spark):
    docs_df = add_conflicting_columns(
        create_dataframe(spark, [(1, "s", 10**12, 1.0)], SIZED_DOCS_SCHEMA)
    )
    (row,) = mix_sources(
        docs_df, assign_round_robin_weights(docs_df, [1]), "length", "worth", 9.0
    ).collect()
    assert (row.copies, row.taken, row.key, row["a.b c"]) == (
        2,
        2 * 10**12,
        "mine",
        "mine",
    )


def test_prose_quality_penalizes_symbols(spark):
    docs_df = texts(spark, enumerate([None, "", "plain " * 500_000, "buy$$$ now!!!"]))
    result_rows = docs_df.orderBy("doc_id").select(prose_quality("text")).collect()
    *clean_scores, spam_score = (score for (score,) in result_rows)
    assert clean_scores == [1, 1, 1] and spam_score < 0.2


def test_handles_empty_input(spark, tmp_path):
    assert (
        queries.mix_documents(
            spark, write_test_tables(tmp_path, documents=[])
        ).collect()
        == []
    )
