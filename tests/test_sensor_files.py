"""Test reading sensor file directories. All files, including malformed lines, are synthetic."""

import os
import re

import pytest

from roomtide.jobs.ingest import ingest_files
from roomtide.plans import files as file_jobs
from roomtide.schema import LINES_SCHEMA, SENSORS
from roomtide.sources.sensor_files import HiddenFilesError, SensorFolder, UnpackedFolder
from roomtide.sources.storage import read_record
from roomtide.streaming.ingest import start_file_ingest
from roomtide.streaming.runner import Progress
from tests.support import at, to_multiset, create_dataframe, write_files, write_tables

SAMPLE_LINE = "1709251200,1.5"


def test_room_and_sensor_are_extracted_verbatim_from_path(spark, tmp_path):
    rooms = ["0313", "print room", "Büro", "a+b", "50%", "%41"]
    contents = {f"{room}/aux_csv_1.csv": SAMPLE_LINE for room in rooms}
    contents |= dict.fromkeys(
        ["0313/notes.txt", "0313/co2.csv.bak", "top.csv"], SAMPLE_LINE
    )
    folder = SensorFolder(write_files(tmp_path / "Übergabe 1+1", contents))
    expected = [
        (at(0), 1.5, room, "aux_csv_1", f"/{room}/aux_csv_1.csv") for room in rooms
    ]
    assert to_multiset(folder.read(spark)) == to_multiset(expected)


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    lines = [
        "1709251200,ERR",
        "oops,2",
        "",
        "  ",
        "1709251201,3\r",
        "1709251202,4" + ",x" * 30_000,
    ]
    folder = SensorFolder(write_files(tmp_path, {"313/co2.csv": "\n".join(lines)}))
    expected = [(at(0), None), (None, 2.0), (at(1), 3.0), (at(2), 4.0)]
    assert to_multiset(folder.read(spark).select("time", "value")) == to_multiset(
        expected
    )


def test_long_and_malformed_lines_yield_one_row_from_files_streams_and_tables(
    spark, tmp_path
):
    lines = [
        SAMPLE_LINE + "," * 200_000,
        "\t",
        "\0",
        f"{SAMPLE_LINE}\r{SAMPLE_LINE}",
        '"',
    ]
    expected = to_multiset([(at(0), 1.5), (at(0), None), *[(None, None)] * 3])
    folder = SensorFolder(
        write_files(tmp_path / "in", {"313/co2.csv": "\n".join(lines)})
    )
    runner = Progress(f"{tmp_path}/state")
    start_file_ingest(spark, folder, f"{tmp_path}/live", runner).awaitTermination()
    line_rows = [
        ("d/313/co2.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    table_readings = file_jobs.ingest_sensor_files(
        spark, write_tables(tmp_path, sensor_lines=line_rows)
    )
    for readings in (
        folder.read(spark),
        spark.read.parquet(f"{tmp_path}/live"),
        table_readings,
    ):
        assert to_multiset(readings.select("time", "value")) == expected


def test_unpack_preserves_leading_bom_and_trailing_carriage_return(spark, tmp_path):
    lines = create_dataframe(
        spark,
        [("d/313/co2.csv", 1, f"\N{BYTE ORDER MARK}{SAMPLE_LINE}\r")],
        LINES_SCHEMA,
    )
    readings = UnpackedFolder(str(tmp_path)).unpack(lines).read(spark)
    assert to_multiset(readings.select("time", "value")) == {(None, None): 1}


@pytest.mark.parametrize("path", ["_lab/co2.csv", ".5a/co2.csv", "313/_aux.csv"])
def test_hidden_sensor_file_raises_error_with_its_path(spark, tmp_path, path):
    allowed_files = dict.fromkeys(
        ["313/co2.csv", "313/.csv", "_SUCCESS", ".git/config"], SAMPLE_LINE
    )
    assert SensorFolder(write_files(tmp_path, allowed_files)).read(spark).count() == 1
    folder = SensorFolder(write_files(tmp_path, {path: SAMPLE_LINE}))
    for read_fn in (folder.read, folder.stream):
        with pytest.raises(HiddenFilesError, match=re.escape(path)):
            read_fn(spark)
    assert SensorFolder(str(tmp_path), skip_hidden=True).read(spark).count() == 1


def test_unpack_prevents_path_traversal_and_round_trips_paths(spark, tmp_path):
    paths = [
        "../../escaped/co2.csv",
        "/rooted/co2.csv",
        "d/_hidden/.co2.csv",
        "d/a:b*[c]{d}/x=1.csv",
        "d/~1/a+b %2F.csv",
        f"d/{'ü' * 200}/co2.csv",
        f"d/a._COPYING_/{'x' * 238}.csv",
    ]
    lines = create_dataframe(
        spark, [(path, 1, SAMPLE_LINE) for path in paths], LINES_SCHEMA
    )
    landing_dir = tmp_path / "a" / "b" / "Übergabe 1"
    folder = UnpackedFolder(str(landing_dir)).unpack(lines)
    assert to_multiset(folder.read(spark).select("file_path")) == to_multiset(
        (path,) for path in paths
    )
    assert all(
        landing_dir in file.parents for file in tmp_path.rglob("*") if file.is_file()
    )


def test_large_file_is_split_consistently_and_read_as_one_file(
    spark, tmp_path, monkeypatch
):
    lines = [("d/313/co2.csv", n, f"{1709251200 + n},{n}") for n in range(1, 26)]
    for min_lines in (10, 4):
        monkeypatch.setattr(
            "roomtide.sources.sensor_files.MIN_LINES_PER_PIECE", min_lines
        )
        folder = UnpackedFolder(str(tmp_path)).unpack(
            create_dataframe(spark, lines, LINES_SCHEMA)
        )
    assert len(list(tmp_path.rglob("co2.csv"))) == 3
    expected = [(at(n), n, "313", "co2", "d/313/co2.csv") for n in range(1, 26)]
    assert to_multiset(folder.read(spark)) == to_multiset(expected)


def test_reingesting_overwrites_table(spark, tmp_path):
    folder = SensorFolder(write_files(tmp_path / "in", {"313/co2.csv": SAMPLE_LINE}))
    ingest_files(spark, folder, f"{tmp_path}/table")
    assert ingest_files(spark, folder, f"{tmp_path}/table").count() == 1


def test_stream_ingests_each_file_once_regardless_of_age(spark, tmp_path):
    landing_dir = tmp_path / "in"
    runner = Progress(f"{tmp_path}/checkpoint")

    def ingest_and_list_sensors():
        folder = SensorFolder(str(landing_dir))
        start_file_ingest(spark, folder, f"{tmp_path}/table", runner).awaitTermination()
        return sorted(
            row.sensor for row in spark.read.parquet(f"{tmp_path}/table").collect()
        )

    write_files(landing_dir, {"d1/313/co2.csv": SAMPLE_LINE})
    assert ingest_and_list_sensors() == ["co2"]
    write_files(landing_dir, {"d0/313/pir.csv": SAMPLE_LINE})
    os.utime(landing_dir / "d0/313/pir.csv", (1e9, 1e9))
    assert ingest_and_list_sensors() == ["co2", "pir"]
    assert ingest_and_list_sensors() == ["co2", "pir"]


def test_every_line_is_skipped_loaded_or_quarantined(spark, tmp_path):
    raw_lines = [SAMPLE_LINE, " ", "1,2,3", "x,2", "1, ", "1,NaN", SAMPLE_LINE]
    lines = [("d/313/co2.csv", n, line) for n, line in enumerate(raw_lines, start=1)]
    data_dir = write_tables(
        tmp_path, sensor_lines=[*lines, ("d/313/notes.txt", 1, "hello")]
    )
    quarantined_df = file_jobs.quarantine_bad_lines(spark, data_dir, f"{tmp_path}/out")

    expected_reasons = [
        (3, "field_count"),
        (4, "bad_time"),
        (5, "missing_value"),
        (6, "bad_value"),
    ]
    assert to_multiset(quarantined_df.select("line_no", "reason")) == to_multiset(
        expected_reasons
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/readings")) == {
        (at(0), 1.5, "313", "co2"): 2
    }
    report = read_record(spark, f"{tmp_path}/out/lines.json")
    assert report == {"rows": 7, "skipped": 1, "loaded": 2, "quarantined": 4}


def test_labelling_reports_missing_values_and_fault_codes(spark, tmp_path):
    lines = [(f"d/313/{sensor}.csv", 1, SAMPLE_LINE) for sensor in SENSORS]
    lines += [
        ("d/313/pir.csv", 2, "1709251200,-3"),
        ("d/313/co2.csv", 2, "1709251200,ERR"),
    ]
    file_jobs.build_labelled_table(
        spark, write_tables(tmp_path, sensor_lines=lines), f"{tmp_path}"
    )
    report = read_record(spark, f"{tmp_path}/labelling.json")
    nonzero_counts = {name: count for name, count in report.items() if count}
    assert nonzero_counts == {"rows": 4, "other_labels": 2, "missing_co2_value": 2}
