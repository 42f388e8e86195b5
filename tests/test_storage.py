"""Tests for output locations, overwrite protection and recovery from interrupted upserts."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, floor, raise_error

from roomtide.functions.clock import DAY
from roomtide.jobs.archive import AlignedTable, ReadingArchive, compact, read_compacted
from roomtide.jobs.retention import TieredArchive
from roomtide.schema import LINES_SCHEMA, READINGS_SCHEMA, SENSORS
from roomtide.sources import storage, versions
from roomtide.sources.csv_export import write_csv
from roomtide.sources.tables import read_table
from roomtide.sources.upsert_table import UpsertTable, period_seconds
from tests.support import at, to_multiset, create_dataframe, collect_rows, write_files

COUNTS = "key BIGINT, n BIGINT"


def delivery(spark, *readings):
    lines = [
        (f"d/313/{sensor}.csv", line_number, f"{at(second).timestamp():.0f},{value}")
        for line_number, (sensor, second, value) in enumerate(readings, start=1)
    ]
    return create_dataframe(spark, lines, LINES_SCHEMA)


@pytest.fixture
def counts(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS, floor(col("key") / 10))
    table.overwrite(create_dataframe(spark, [(1, 2), (11, 5)], COUNTS))
    return table


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_writers_refuse_to_overwrite_unrelated_files(spark, small_model, tmp_path):
    out_dir = write_files(tmp_path, {"notes.txt": "keep me"})
    df = create_dataframe(spark, [], READINGS_SCHEMA)
    for write in (
        storage.save_table,
        write_csv,
        compact,
        lambda _, path: small_model.save(path),
    ):
        with pytest.raises(FileExistsError):
            write(df, out_dir)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_temp_tables_are_deleted_on_replace_and_context_exit(spark):
    def table_exists(df) -> bool:
        return storage.exists(spark, df.inputFiles()[0])

    with storage.TempTables(spark, "rounds") as temp_tables:
        first_df = temp_tables.add(spark.range(3))
        second_df = temp_tables.replace(first_df.filter("id > 0"))
        assert not table_exists(first_df) and second_df.count() == 2
    assert not table_exists(second_df)


def test_partition_period_cannot_change_once_set(spark, tmp_path):
    assert period_seconds(spark, str(tmp_path), 7) == 7 * DAY
    with pytest.raises(ValueError, match="7 days"):
        period_seconds(spark, str(tmp_path), 1)


def test_replace_rewrites_only_target_partitions_and_preserves_snapshots(spark, counts):
    snapshot_df = counts.read()
    untouched_files = counts.read([1]).inputFiles()
    for _ in range(3):
        counts.replace([-1, 0], create_dataframe(spark, [(1, 3), (-4, 2)], COUNTS))
    assert to_multiset(counts.read()) == to_multiset([(1, 3), (11, 5), (-4, 2)])
    assert counts.read([1]).inputFiles() == untouched_files
    assert to_multiset(snapshot_df) == to_multiset([(1, 2), (11, 5)])
    retired_dirs = counts.retired_folders()
    assert len(retired_dirs) == 3
    assert not any(
        path in file for path in retired_dirs for file in counts.read().inputFiles()
    )


def test_failed_write_leaves_table_unchanged(counts):
    failing_df = counts.read().withColumn(
        "n", raise_error("lost executor").cast("bigint")
    )
    with pytest.raises(PySparkException):
        counts.replace([0, 1], failing_df)
    assert to_multiset(counts.read()) == to_multiset([(1, 2), (11, 5)])


def test_replace_can_be_retried_after_interrupted_commit(spark, counts, monkeypatch):
    def interrupt_commit(_, path, __):
        storage.write_record(spark, path, {})
        raise KeyboardInterrupt

    updates_df = create_dataframe(spark, [(1, 12)], COUNTS)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "write_record", interrupt_commit)
        counts.replace([0], updates_df)
    assert to_multiset(counts.read()) == to_multiset([(1, 2), (11, 5)])
    counts.replace([0], updates_df)
    assert to_multiset(counts.read()) == to_multiset([(1, 12), (11, 5)])


def test_truncated_record_is_treated_as_missing(spark, tmp_path):
    write_files(tmp_path, {"record.json": '{"number": 3, "chan'})
    assert storage.read_record(spark, f"{tmp_path}/record.json") == {}


def test_replace_can_empty_partitions_but_not_overwrite_unlisted_ones(spark, counts):
    with pytest.raises(ValueError, match="displace"):
        counts.replace([0], create_dataframe(spark, [(12, 1)], COUNTS))
    counts.replace([0], create_dataframe(spark, [], COUNTS))
    assert to_multiset(counts.read()) == to_multiset([(11, 5)])


def test_archive_merge_is_idempotent(spark, tmp_path):
    archive = ReadingArchive(spark, str(tmp_path))
    archive.store(
        create_dataframe(
            spark, [(at(s), 1.0, "313", "co2") for s in (-1, 0, 5)], READINGS_SCHEMA
        )
    )
    original_files = set(archive.read().inputFiles())
    lines_df = delivery(
        spark, ("co2", 0, 1), ("co2", 5, 9), ("co2", 5, 0.5), ("co2", 10, 3)
    )

    merged_df = archive.merge(lines_df, "monday").select("time", "value", "change")
    expected = [(at(-1), 1.0), (at(0), 1.0), (at(5), 0.5), (at(10), 3.0)]
    changes = ["kept", "unchanged", "updated", "inserted"]
    assert to_multiset(merged_df) == to_multiset(
        (*row, change) for row, change in zip(expected, changes)
    )
    assert len(original_files & set(archive.read().inputFiles())) == 1
    assert to_multiset(
        archive.merge(lines_df, "monday").select("time", "value")
    ) == to_multiset(expected)


def test_aligned_row_is_built_incrementally_across_deliveries(spark, tmp_path):
    archive = ReadingArchive(spark, f"{tmp_path}/a")
    aligned = AlignedTable(spark, f"{tmp_path}/b")
    archive.store(
        create_dataframe(
            spark, [(at(0), 1.0, "313", s) for s in SENSORS[2:]], READINGS_SCHEMA
        )
    )
    aligned.store(archive.read())
    steps = [
        ("pir", 2, []),
        ("co2", 3, ["new"]),
        ("co2", 3, ["same"]),
        ("pir", 0, ["changed"]),
    ]
    for index, (sensor, value, expected_changes) in enumerate(steps):
        lines_df = delivery(spark, (sensor, 0, value))
        delivery_id = f"delivery {index}"
        refreshed_df = aligned.refresh(archive.read(), lines_df, delivery_id)
        assert [row.change for row in refreshed_df.collect()] == expected_changes
        archive.merge(lines_df, delivery_id)
    assert to_multiset(aligned.read()) == to_multiset(
        [(0.0, 3.0, 1.0, 1.0, 1.0, at(0), "313")]
    )


def test_interrupted_expiry_does_not_lose_or_duplicate_readings(
    spark, tmp_path, monkeypatch
):
    archive = TieredArchive(spark, f"{tmp_path}/raw", f"{tmp_path}/summary")
    rows = [(time, 2.0, "313", "co2") for time in (at(-1), at(5), at(10), at(20), None)]
    archive.store(create_dataframe(spark, rows, READINGS_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "_remove_before", lambda _: 1 / 0)
        archive.expire(at(10))
    archive.expire(at(20))
    assert to_multiset(archive.raw.read()) == to_multiset(rows[3:])
    summary_df = archive.summary.read().select("hour_start", "readings", "value_sum")
    assert to_multiset(summary_df) == to_multiset(
        [(at(-3600), 1, 2.0), (at(0), 2, 4.0)]
    )


def test_compacting_one_day_leaves_other_partitions_unchanged(spark, tmp_path):
    rows = [(at(second), 1.0, "313", "007") for second in (-1, -1, 0)]
    compact(create_dataframe(spark, rows, READINGS_SCHEMA), str(tmp_path))
    (february_file,) = tmp_path.glob("sensor=007/reading_day=2024-02-29/*.parquet")

    new_rows = [(at(second), 2.0, "313", "007") for second in (-1, 0)]
    compact(
        create_dataframe(spark, new_rows, READINGS_SCHEMA),
        str(tmp_path),
        days=[date(2024, 3, 1)],
    )
    stored_df = read_compacted(spark, str(tmp_path)).select("time", "value", "sensor")
    assert to_multiset(stored_df) == to_multiset(
        [(at(-1), 1.0, "007"), (at(0), 2.0, "007")]
    )
    assert february_file.exists()


def test_compacted_partition_is_one_file_sorted_by_room_and_time(
    spark, office, tmp_path
):
    compact(read_table(spark, office, "sensor_readings"), str(tmp_path))
    (file,) = tmp_path.glob("sensor=co2/reading_day=2024-03-01/*.parquet")
    sort_keys = collect_rows(
        spark.read.parquet(str(file)).select("room", "time").dropna()
    )
    assert sort_keys == sorted(sort_keys)
