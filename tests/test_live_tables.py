"""Test that live table write volume scales with batch size rather than table history."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roomtide.plans import live
from roomtide.schema import MESSAGES_SCHEMA
from roomtide.sources import live_table
from roomtide.sources.live_table import DerivedTable, LiveTable
from roomtide.sources.tables import file_stream
from roomtide.streaming.rollups import DeduplicatedMessages
from roomtide.streaming.runner import Progress
from tests.support import append_rows, at, to_multiset, create_dataframe, write_tables

COUNTS = "key BIGINT, n BIGINT"


def count_written_rows(directory) -> int:
    """Count all rows ever written, relying on files never being overwritten or deleted."""
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_write_volume_is_stable_from_6_to_24_shuffled_batches(
    spark, office_rows, tmp_path
):
    messages = list(office_rows["office_messages"])
    rows_written = {}
    Random(0).shuffle(messages)
    for file_index in range(24):
        append_rows(tmp_path, "office_messages", messages[file_index::24])
    for num_batches in (6, 24):
        reader = file_stream(spark, MESSAGES_SCHEMA, files_per_batch=24 // num_batches)
        stream = reader.parquet(f"{tmp_path}/office_messages.parquet")
        deduplicated = DeduplicatedMessages(spark, f"{tmp_path}/{num_batches}")
        deduplicated.start(
            stream, Progress(f"{tmp_path}/state-{num_batches}")
        ).awaitTermination()
        assert deduplicated.table.latest().number == num_batches
        rows_written[num_batches] = count_written_rows(tmp_path / str(num_batches))
    assert (
        rows_written[6]
        <= rows_written[24]
        <= min(len(messages), 1.05 * rows_written[6])
    )


@pytest.mark.parametrize(
    "job",
    [
        live.stream_room_window_means,
        live.stream_align_sensors,
        live.stream_activity_changes,
        live.stream_silent_rooms,
        live.stream_label_messages,
    ],
)
def test_late_row_writes_only_affected_keys(spark, office_rows, tmp_path, job):
    job(spark, write_tables(tmp_path / "data", **office_rows), f"{tmp_path}/out")
    initial_count = count_written_rows(tmp_path / "out")
    late_rows = {
        "office_messages": [(0, 1, at(5000), b"1,2,3,4,2024-03-01 00:00:01,313")],
        "sensor_readings": [(at(0), 30.0, "313", "pir")],
        "score_log": [("v1", "313", at(1), 0.99, 1)],
    }
    job(spark, write_tables(tmp_path / "data", **late_rows), f"{tmp_path}/out")
    assert 0 < count_written_rows(tmp_path / "out") - initial_count <= 8


def test_compaction_preserves_snapshot_reads_and_idempotent_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_table, "RUNS_PER_MERGE", 2)
    table = LiveTable(spark, str(tmp_path), COUNTS, summed, "key")
    snapshots = []
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        batch = [(-1, 1), (batch_id, 10)]
        assert to_multiset(
            table.append(str(batch_id), create_dataframe(spark, batch, COUNTS))
        ) == to_multiset(batch)
        snapshots.append(table.read())
    assert to_multiset(snapshots[-1]) == to_multiset(
        [(-1, 5), *((batch_id, 10) for batch_id in range(5))]
    )
    assert to_multiset(snapshots[0]) == to_multiset([(-1, 1), (0, 10)])
    assert (len(table.latest().folders), len(table.retired_folders())) == (2, 6)


def test_revise_writes_only_changed_rows(spark, tmp_path):
    table = DerivedTable(spark, str(tmp_path), COUNTS, "key")
    table.revise(
        "a", create_dataframe(spark, [(1, None), (2, 2), (3, 3), (9, 9)], COUNTS)
    )
    table.revise(
        "b",
        create_dataframe(spark, [(1, None), (2, 5)], COUNTS),
        lambda rows: rows.filter("key < 5"),
    )
    assert to_multiset(table.read()) == to_multiset([(1, None), (2, 5), (9, 9)])
    assert count_written_rows(tmp_path) == 4 + 3
