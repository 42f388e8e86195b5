import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roomtide.llm import queries
from roomtide.sources.storage import materialize
from tests.llm.corpus import (
    TOXIC_WORDS,
    add_conflicting_columns,
    write_test_tables,
    apply_random_edits,
    generate_text,
    uses_python_workers,
    tokenize,
)
from tests.support import to_multiset

SOURCES = ["books", "web", "web", None]
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100, lang), lang, SOURCES[doc_id % 4])
    for doc_id, lang in enumerate(["aa", "bb"] * 100)
]
EDGE_CASE_DOCS = [
    (None, generate_text(500), None, None),
    (501, generate_text(501, 50_000), "aa", "long"),
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} {TOXIC_WORDS[doc_id % 4]}", "aa", "web")
    for doc_id in range(200, 260)
]
NO_LANGUAGE_DOCS = [
    (300, None, "aa", "web"),
    (301, "", None, None),
    (302, "1 2 3", "bb", "web"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, *CLEAN_DOCS[1][1:]),
    (401, apply_random_edits(CLEAN_DOCS[2][1], 0, 1), "aa", "books"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [
        (row[0], 1, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS[::3] + TOXIC_DOCS[:40]
    ]
    documents = (
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + NO_LANGUAGE_DOCS + DUPLICATE_DOCS
    )
    return write_test_tables(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, folder):
    docs_df = add_conflicting_columns(queries.read_corpus_table(spark, folder))
    input_dtypes, rows_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, folder)
        docs_df = materialize(result_df, name)
        assert docs_df.dtypes == input_dtypes
        rows_by_stage[name] = to_multiset(
            docs_df.select("doc_id", "text", "lang", "source")
        )

    assert rows_by_stage["language_id"] == to_multiset(
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS
    )
    assert rows_by_stage["toxicity"] == to_multiset(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS
    )
    assert rows_by_stage["minhash_near_dedup"] == to_multiset(
        CLEAN_DOCS + EDGE_CASE_DOCS
    )
    mixed_rows = rows_by_stage["source_mixing"]
    assert set(mixed_rows) <= set(CLEAN_DOCS + EDGE_CASE_DOCS) and set(
        mixed_rows.values()
    ) == {1, 2}
    assert (
        sum(len(tokenize(row[1])) for row in mixed_rows.elements() if row[3] == "books")
        == 10_000
    )
    assert not uses_python_workers(result_df)

    reference_tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    expected = to_multiset(
        (doc_id, *reference_tokenizer.encode(text).ids)
        for doc_id, text, *_ in mixed_rows.elements()
    )
    for encoded_df in (
        corpus_pipeline.encode(spark, docs_df, folder),
        corpus_pipeline.run(spark, folder),
    ):
        assert (
            to_multiset((row.doc_id, *row.token_ids) for row in encoded_df.collect())
            == expected
        )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_test_tables(tmp_path, documents=[], labels=[])
        ).count()
        == 0
    )
