"""Tests that skewed keys and heavily duplicated rows are distributed across tasks."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    least,
    lit,
    sin,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from roomtide.models import per_room
from roomtide.operators import components
from roomtide.operators.alignment import align_exact
from roomtide.operators.labels import attach_labels
from roomtide.operators.series import outliers
from roomtide.operators.skew import number_duplicates
from roomtide.operators.splits import ranked_split
from roomtide.schema import FEATURES, SENSORS
from roomtide.session import configured
from tests.support import to_multiset, create_dataframe

# Disable broadcast joins and lower the AQE thresholds so a small table triggers skew handling.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def hot_readings(spark):
    """Yield 30,000 readings, about 29,000 of which share one (room, sensor, time) key."""
    capped_id = least("id", lit(1001))
    with ExitStack() as stack:
        for name, value in SKEW_JOIN_CONF.items():
            stack.enter_context(configured(spark, name, value))
        yield spark.range(0, 30_000, 1, 8).select(
            timestamp_seconds(floor(capped_id / 5) % 200).alias("time"),
            sin("id").alias("value"),
            when(col("id") >= 0, "313").alias("room"),
            lit(list(SENSORS))[(capped_id % 5).cast("int")].alias("sensor"),
        )


def labelled(readings):
    return attach_labels(
        readings, readings.groupBy("room", "time").agg(lit(1).alias("label"))
    )


def create_skewed_join_inputs(readings):
    """Return training rows skewed towards one room and the per-room models fitted on them."""
    room = concat("sensor", unix_seconds("time"))
    label = (col("value") > 0).cast("int")
    df = readings.withColumns(
        {"room": room, "label": label, **dict.fromkeys(FEATURES, lit(1))}
    )
    return df, per_room.fit_room_models(df)


def fitted_by_room(readings):
    df, models_df = create_skewed_join_inputs(readings)
    return per_room._compute_newton_steps(df, models_df.dropna())


def scored_by_room(readings):
    return per_room.score_by_room(*create_skewed_join_inputs(readings))


def linked_through_small_hub(readings):
    edges_df = readings.select(F.abs(xxhash64("value")), unix_seconds("time"))
    return components._large_star(edges_df.toDF("node", "root"))


def linked_through_large_hub(readings):
    edges_df = readings.select(unix_seconds("time"), -F.abs(xxhash64("value")))
    return components._small_star(edges_df.toDF("node", "root"))


@pytest.mark.parametrize(
    "operator",
    [
        align_exact,
        ranked_split,
        outliers,
        labelled,
        fitted_by_room,
        scored_by_room,
        linked_through_small_hub,
        linked_through_large_hub,
    ],
)
def test_shuffle_join_splits_skewed_partition(hot_readings, capsys, operator):
    result_df = operator(hot_readings)
    result_df.toArrow()
    result_df.explain()
    assert "(skew=true)" in capsys.readouterr().out


def test_duplicates_are_numbered_across_chunks(spark):
    df = create_dataframe(spark, [("a",)] * 7 + [(None,)] * 3, "room STRING")
    expected = [("a", n) for n in range(1, 8)] + [(None, n) for n in range(1, 4)]
    assert to_multiset(number_duplicates(df, copies_per_chunk=3)) == to_multiset(
        expected
    )
