"""Tests that streaming output is independent of batching, arrival order, restarts and crashes."""

from random import Random

import pytest

from roomtide.functions.clock import DAY
from roomtide.plans import live
from roomtide.schema import INPUT_TOPIC, MESSAGES_SCHEMA
from roomtide.sources.storage import read_record
from roomtide.sources.topics import FolderTopics
from roomtide.streaming.recovery import MessageJournal
from roomtide.streaming.runner import Progress
from tests.support import (
    JOBS,
    append_rows,
    assert_same_rows,
    at,
    to_multiset,
    run_duckdb_query,
    remove_last_commit,
    create_dataframe,
    collect_rows,
    sql_twin,
    write_tables,
)

SOURCE_TABLES = ("office_messages", "sensor_readings", "score_log")


def split_into_batches(rows: list[tuple], num_batches: int) -> list[list[tuple]]:
    """Assign contiguous chunks of ``rows`` to random batches, delaying a few rows to the last."""
    rng = Random(num_batches)
    chunk_size = len(rows) // 11 + 1
    batch_by_chunk = [rng.randrange(num_batches) for _ in range(11)]
    batches = [[] for _ in range(num_batches)]
    for index, row in enumerate(rows):
        is_late = index < 2 * chunk_size and rng.random() < 0.2
        batches[-1 if is_late else batch_by_chunk[index // chunk_size]].append(row)
    return batches


@pytest.mark.parametrize(
    "name",
    [
        "stream_parse_messages",
        "stream_quarantine_messages",
        "stream_repair_messages",
        "stream_route_predictions",
        "stream_drop_resent_messages",
        "stream_room_window_means",
        "stream_latest_room_state",
        "stream_align_sensors",
        "stream_activity_changes",
        "stream_silent_rooms",
        "stream_label_messages",
    ],
)
def test_output_matches_sql_after_each_batch_and_crash(
    spark, office_rows, tmp_path, name
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_tables(
        data_dir, **{table: office_rows[table] for table in ("rooms", "room_snapshots")}
    )
    for index, batch in enumerate(
        zip(*[split_into_batches(office_rows[source], 3) for source in SOURCE_TABLES])
    ):
        if index == 2:
            remove_last_commit(out_dir / "checkpoint")
        write_tables(data_dir, **dict(zip(SOURCE_TABLES, batch)))
        result_df = JOBS[name](spark, str(data_dir), str(out_dir))
        assert_same_rows(result_df, run_duckdb_query(data_dir, sql_twin(name)))


def test_late_score_adds_and_retracts_activity_changes_across_days(spark, tmp_path):
    def process_scores(*scores):
        rows = [
            ("v1", "313", at(day * DAY), probability, None)
            for day, probability in scores
        ]
        data_dir = append_rows(tmp_path, "score_log", rows)
        changes_df = live.stream_activity_changes(spark, data_dir, f"{tmp_path}/out")
        return sorted(
            collect_rows(changes_df.select("time", "active", "previous_change"))
        )

    initial = (at(0), False, None)
    day_20 = at(20 * DAY)
    day_40 = at(40 * DAY)
    assert process_scores((0, 0.1), (20, 0.9), (30, 0.9), (40, 0.1)) == [
        initial,
        (day_20, True, at(0)),
        (day_40, False, day_20),
    ]
    day_10 = at(10 * DAY)
    assert process_scores((10, 0.9)) == [
        initial,
        (day_10, True, at(0)),
        (day_40, False, day_10),
    ]
    assert process_scores((0, 0.9)) == [(at(0), True, None), (day_40, False, at(0))]


def test_silence_alert_opens_on_timeout_closes_on_resume_and_retracts_on_late_data(
    spark, tmp_path
):
    def process_message(second, value=b",,,,,313"):
        data_dir = append_rows(
            tmp_path, "office_messages", [(0, second, at(second), value)]
        )
        return collect_rows(
            live.stream_silent_rooms(spark, data_dir, f"{tmp_path}/out").drop("room")
        )

    assert process_message(-100) == []
    assert process_message(201, value=None) == [(at(-100), None)]
    assert process_message(400) == [(at(-100), at(400))]
    assert process_message(200) == []


def test_late_motion_reading_relabels_next_day_message(spark, tmp_path):
    def ingest_and_label(**tables):
        data_dir = write_tables(tmp_path, **tables)
        labelled_df = live.stream_label_messages(spark, data_dir, f"{tmp_path}/out")
        return collect_rows(labelled_df.select("pir_time", "label"))

    message = (0, 1, at(9), b"1,2,3,4,2024-03-01 00:00:08,313")
    assert ingest_and_label(office_messages=[message], sensor_readings=[]) == [
        (None, None)
    ]
    assert ingest_and_label(sensor_readings=[(at(-1), 4.0, "313", "pir")]) == [
        (at(-1), 1)
    ]


def test_every_message_is_accepted_or_quarantined(spark, office, office_rows, tmp_path):
    quarantined_df = live.stream_quarantine_messages(spark, office, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    offsets = to_multiset(accepted_df.select("msg_offset")) + to_multiset(
        quarantined_df.select("msg_offset")
    )
    assert offsets == to_multiset(
        (offset,) for _, offset, *_ in office_rows["office_messages"]
    )
    (report_path,) = (tmp_path / "reports").glob("*.json")
    counts = {"accepted": accepted_df.count(), "quarantined": quarantined_df.count()}
    assert read_record(spark, str(report_path)) == {"rows": offsets.total(), **counts}


@pytest.mark.parametrize("stop_after", [1, 3])
def test_crash_between_write_and_commit_creates_no_duplicates(
    spark, tmp_path, stop_after
):
    topics = FolderTopics(f"{tmp_path}/topics", files_per_batch=1)
    for offset in range(3):
        message = [(0, offset, at(0), None, INPUT_TOPIC)]
        topics.publish(
            create_dataframe(spark, message, f"{MESSAGES_SCHEMA}, topic STRING"),
            str(offset),
        )
    journal = MessageJournal(spark, f"{tmp_path}/journal")
    runner = Progress(f"{tmp_path}/state")
    outcome = journal.rehearse_restart(
        topics.subscribe(spark, INPUT_TOPIC), runner, stop_after
    )
    assert outcome == {"stopped": True, "batches": 3}
    assert collect_rows(journal.partition_totals()) == [(0, 3, 3, 0, 0, 2)]
