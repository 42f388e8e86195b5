"""Test the query plan properties that the jobs rely on to scale."""

import re

import pytest

from roomtide.plans import (
    alignment,
    building,
    evaluation,
    preparation,
    profiling,
    series,
)
from roomtide.session import configured


@pytest.fixture
def plan_of(spark, office, capsys):
    def explain(job) -> str:
        with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            job(spark, office).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        alignment.align_sensors,
        alignment.align_sensors_asof,
        alignment.resample_forward_fill,
        building.correlated_room_pairs,
        building.occupancy_sessions,
        evaluation.compare_model_versions,
        evaluation.message_lateness,
        evaluation.roc_curve,
        series.stuck_sensor_runs,
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(plan_of, job):
    forbidden_pattern = (
        "SinglePartition|CartesianProduct|BroadcastExchange|BatchEvalPython"
    )
    assert not re.search(forbidden_pattern, plan_of(job))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (preparation.random_split, 0),
        (preparation.stable_key_split, 0),
        (profiling.null_profile, 1),
        (profiling.summary_statistics, 1),
        (evaluation.confusion_by_room, 1),
        (alignment.stage_row_counts, 2),
        (alignment.align_sensors_asof, 2),
        (alignment.resample_forward_fill, 2),
        (series.rolling_sensor_statistics, 2),
        (series.stuck_sensor_runs, 3),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(plan_of, job, shuffles):
    nodes = re.findall(r"^\(\d+\) (\w+)", plan_of(job), re.MULTILINE)
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, shuffles)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(sensor,pir)" in plan_of(building.floor_utilisation)
    assert "ReadSchema: struct<pir_value:double>" in plan_of(
        profiling.pir_value_distribution
    )


@pytest.mark.parametrize(
    "job", [alignment.align_sensors, evaluation.compare_model_versions]
)
def test_plan_has_no_python_udfs_or_scratch_tables(plan_of, job):
    assert not re.search("Python|Pandas|scratch", plan_of(job))


def test_chronological_split_reuses_exchange_for_timestamp_counts(
    spark, office, capsys
):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = preparation.chronological_split(spark, office)
        result.toArrow()
        result.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in executed_plan and executed_plan.count("FileScan") == 2


def test_message_lateness_does_not_reparse_payloads(plan_of):
    assert "value:binary" not in plan_of(evaluation.message_lateness)
