"""Tests that task count, not task size, grows with the input, regardless of shuffle settings."""

import re

import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, timestamp_seconds

from roomtide import session
from roomtide.jobs.archive import compact
from roomtide.operators.rolling import compute_rolling_statistics
from roomtide.operators.series import find_stuck_runs
from tests.support import to_multiset

ROWS_PER_TASK = 1000


@pytest.fixture
def readings(spark, monkeypatch):
    """Return input for 12 tasks: 100 constant readings in each of 120 rooms, one room per day."""
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", ROWS_PER_TASK)
    room = col("id") % 120
    return spark.range(12 * ROWS_PER_TASK).select(
        timestamp_seconds(room * 86_400 + floor(col("id") / 120)).alias("time"),
        lit(400.0).alias("value"),
        room.cast("string").alias("room"),
        lit("co2").alias("sensor"),
    )


def test_rolling_statistics_limit_rows_per_task(readings):
    task_sizes = to_multiset(
        compute_rolling_statistics(readings).select(spark_partition_id())
    ).values()
    assert (
        sum(task_sizes) == 12 * ROWS_PER_TASK and max(task_sizes) <= 2 * ROWS_PER_TASK
    )


def test_compaction_distributes_writes_and_preserves_session_conf(
    spark, readings, tmp_path
):
    original_conf = spark.conf.getAll
    counts_df = compact(readings.union(readings), str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert to_multiset(counts_df.select("rows_in", "rows_out")) == {(200, 100): 120}
    task_ids = [file.name.split("-")[1] for file in tmp_path.glob("*/*/*.parquet")]
    assert len(task_ids) == 120 and len(set(task_ids)) > 12


def test_find_stuck_runs_scales_partitions_with_row_count(readings, capsys):
    runs_df = find_stuck_runs(readings)
    runs_df.explain()
    assert re.search(r"slice_no\S*, 12\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert to_multiset(runs_df.select("readings")) == {(100,): 120}
