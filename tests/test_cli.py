"""End-to-end tests for the command-line interface."""

import json
import re
from collections import defaultdict
from pathlib import Path

import pytest

from roomtide import cli
from roomtide.schema import INPUT_TOPIC, OUTPUT_TOPICS
from roomtide.sources.topics import FolderTopics
from tests.support import JOBS, write_files

SMALL_MODEL_ARGS = ("--trees", 2, "--depth", 2)


@pytest.fixture
def roomtide(spark, monkeypatch, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    return run_cli


@pytest.fixture(scope="module")
def files(office_rows, tmp_path_factory):
    contents = defaultdict(str)
    for path, _, line in office_rows["sensor_lines"]:
        contents[path] += f"{line}\n"
    return write_files(tmp_path_factory.mktemp("files"), contents)


def test_batch_and_streaming_ingest_row_counts_match(spark, roomtide, files, tmp_path):
    assert "sensor: string" in roomtide("ingest", files, tmp_path / "long", "--show")
    roomtide("watch", files, tmp_path / "live", tmp_path / "state")
    batch_df, streamed_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("long", "live")
    )
    assert batch_df.count() == streamed_df.count() > 0
    roomtide("compact", tmp_path / "long", tmp_path / "compact", "--days", "2024-03-01")
    assert {partition.name for partition in tmp_path.glob("compact/*/*")} == {
        "reading_day=2024-03-01"
    }


def test_profiles_files_and_expires_readings(spark, roomtide, files, tmp_path):
    assert "stddev_value" in roomtide("profile", files, tmp_path)
    assert {"overview", "motion_values", "profile"} < {
        path.name for path in tmp_path.iterdir()
    }
    tier_dirs = (tmp_path / "raw", tmp_path / "summary")
    stdout = roomtide(
        "expire", *tier_dirs, "2024-03-01", "--start-from", tmp_path / "readings"
    )
    assert re.findall(r"/part=(\d+)$", stdout, re.MULTILINE) == ["19782"]


def test_exports_table_and_rejects_overwriting_source(spark, roomtide, files, tmp_path):
    roomtide("label", files, tmp_path)
    table_dir = tmp_path / "labelled"
    for command in ("export", "compact"):
        with pytest.raises(SystemExit, match="being read"):
            roomtide(command, table_dir, f"{table_dir}/")
    roomtide("export", table_dir, tmp_path / "csv", "--single-file")
    (csv_file,) = tmp_path.glob("csv/*.csv")
    header, *lines = csv_file.read_text(encoding="utf-8").splitlines()
    assert header == "co2_value,temp_value,light_value,humidity_value,time,room,label"
    assert len(lines) == spark.read.parquet(str(table_dir)).count()


def test_train_promote_replay_score_and_peek(spark, roomtide, files, tmp_path):
    model_dir, store_dir, topics_dir, output_dir = (
        tmp_path / name for name in ("model", "store", "topics", "out")
    )
    roomtide("train", files, model_dir, output_dir, "--single-file", *SMALL_MODEL_ARGS)
    assert len(list(output_dir.glob("held_out/*.csv"))) == 1
    assert roomtide("promote", model_dir, store_dir) == "v000001\n"
    roomtide("replay", output_dir / "held_out", topics_dir, output_dir)
    roomtide(
        "score",
        topics_dir,
        store_dir,
        output_dir,
        tmp_path / "state",
        "--follow-store",
        "--json",
        "--once",
    )

    routed_df = FolderTopics(str(topics_dir)).read(spark, *OUTPUT_TOPICS)
    assert (
        routed_df.count()
        == FolderTopics(str(topics_dir)).read(spark, INPUT_TOPIC).count()
        > 0
    )
    assert set(json.loads(routed_df.first().value)) == {
        "model_version",
        "room",
        "time",
        "prediction",
    }
    assert "office-no-activity" in roomtide("peek", topics_dir)


def test_pipeline_runs_stage_by_stage(roomtide, files, tmp_path):
    for stage in ("train", "replay", "score", "score", "account"):
        stdout = roomtide(
            "chain",
            files,
            tmp_path / "t",
            tmp_path,
            "--stage",
            stage,
            *SMALL_MODEL_ARGS,
        )
    assert "batch_activity" in stdout


def test_docs_list_all_registered_jobs():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_lists_and_runs_registered_jobs(spark, roomtide, office, tmp_path):
    assert [line.split()[0] for line in roomtide("jobs").splitlines()] == list(JOBS)
    assert "trainable" in roomtide(
        "run", "class_balance", office, "--result", tmp_path / "result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 2
    roomtide("run", "quarantine_bad_lines", office, "--output", tmp_path / "out")
    assert (tmp_path / "out" / "lines.json").exists()
    with pytest.raises(SystemExit, match="--result"):
        roomtide("run", "class_balance", office, "--output", tmp_path)
