"""Check that corpus jobs expressible in SQL match their reference queries run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from roomtide.llm import queries, queries_sql
from tests.llm.corpus import write_test_tables, apply_random_edits, generate_text
from tests.support import NAN, assert_same_rows, get_sample_data_dir

JOBS = "deduplicate_embeddings deduplicate_documents archive_pages find_related_documents".split()


@pytest.fixture(scope="module")
def corpus():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    """Write synthetic tables with nulls, near-duplicates, duplicate rows and duplicate IDs."""
    long_text = generate_text(1, 200)
    doc_rows = [
        (0, long_text),
        (1, long_text.upper()),
        (2, apply_random_edits(long_text, 1, 2)),
        (3, apply_random_edits(long_text, 2, 40)),
    ]
    doc_rows += [
        (50, None),
        (100, " "),
        (150, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (4, "c"),
        (None, "c"),
    ]
    vectors = [
        [3.0, 4.0],
        [3.0, 4.1],
        [4.0, 3.0],
        [3.0],
        [0.0, 0.0],
        [1.0, NAN],
        [1.0, None],
        None,
    ]
    embeddings = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)] * 2
    return write_test_tables(
        tmp_path_factory.mktemp("untidy"),
        documents=[(doc_id, text, None, None) for doc_id, text in doc_rows],
        embeddings=[*embeddings, (20, vectors[0], None), (None, vectors[0], 1)],
        pages=[
            (doc_id, "http://example.org/" if doc_id else None, text)
            for doc_id, text in doc_rows
        ],
    )


@pytest.mark.parametrize("tables", ["untidy", "corpus"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert expected.num_rows
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
