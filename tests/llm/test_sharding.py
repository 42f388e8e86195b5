import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from roomtide.llm import queries
from roomtide.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import add_conflicting_columns, write_test_tables
from tests.support import to_multiset, create_dataframe

SOURCES = ["hot"] * 6 + ["warm"] * 3 + [None]
ROWS = [(doc_id, SOURCES[doc_id % 10]) for doc_id in range(1003)]


def shard_rows(spark, rows, shard_count=7, **options):
    return assign_shards(
        create_dataframe(spark, rows, "doc_id long, source string"),
        shard_count,
        **options,
    )


def assert_balanced_and_contiguous(rows, shard_count):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard_id)
        for shard_id in range(shard_count)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_every_sliding_window_preserves_source_proportions(spark):
    result_rows = shard_rows(spark, ROWS).orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(result_rows, 7)
    for start in range(len(result_rows) - 50):
        counts = Counter(row.source for row in result_rows[start : start + 50])
        assert counts == pytest.approx({"hot": 30, "warm": 15, None: 5}, abs=2)


def test_assignment_depends_on_seed_but_not_input_order(spark):
    baseline = to_multiset(shard_rows(spark, ROWS))
    assert to_multiset(shard_rows(spark, ROWS[::-1])) == baseline
    assert len(to_multiset(shard_rows(spark, ROWS, seed=1)) & baseline) < 20


def test_distributes_duplicates_and_single_row_sources_evenly(spark):
    result_rows = shard_rows(
        spark, [(None, "same")] * 700 + [(doc_id, str(doc_id)) for doc_id in range(700)]
    ).collect()
    assert_balanced_and_contiguous(result_rows, 7)
    counts = Counter(row.shard for row in result_rows if row.source == "same")
    assert counts == pytest.approx(dict.fromkeys(range(7), 100), abs=20)


def test_writes_rows_in_slot_order_and_preserves_conflicting_columns(spark, tmp_path):
    docs_df = add_conflicting_columns(
        create_dataframe(spark, ROWS, "doc_id long, source string")
    )
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert [(row["slot"], row["row_no"]) for row in rows] == [
        (slot, "mine") for slot in range(334)
    ]


@pytest.mark.parametrize("contents", [[], [None, "", "é", "é", "long " * 500_000]])
def test_fewer_documents_than_shards(spark, tmp_path, contents):
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(contents)]
    result_rows = queries.shard_documents(
        spark, write_test_tables(tmp_path, documents=rows)
    ).collect()
    assert_balanced_and_contiguous(result_rows, queries.SHARDS)
    encoded_texts = [(text or "").encode() for text in contents]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert sorted(row[:4] for row in result_rows) == expected
