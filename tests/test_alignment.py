"""Tests for sensor time alignment, using cases small enough to verify by hand."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from roomtide.jobs.ingest import write_sensor_tables
from roomtide.operators import alignment
from roomtide.operators.labels import attach_labels
from roomtide.schema import ROOM_TIME_FIELDS, READINGS_SCHEMA, SENSORS
from tests.support import NAN, at, to_multiset, create_dataframe

VALUES = st.lists(st.sampled_from([None, NAN, 0.0, 1.0, 2.5]), min_size=1, max_size=3)


def create_readings_df(spark, **series):
    rows = [
        (at(s), value, "313", sensor)
        for sensor in series
        for s, value in series[sensor]
    ]
    return create_dataframe(spark, rows, READINGS_SCHEMA)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[VALUES] * len(SENSORS)), min_size=3, max_size=6))
def test_exact_alignment_returns_cartesian_product_per_key(spark, groups):
    rows = [
        (at(second), value, room, sensor)
        for second, group in enumerate(groups)
        for sensor, values in zip(SENSORS, group)
        for value, room in product(values, ["", None])
    ]
    expected = [
        (*combination, at(s), "")
        for s, group in enumerate(groups)
        for combination in product(*group)
    ]
    readings_df = create_dataframe(spark, rows, READINGS_SCHEMA)
    assert to_multiset(
        alignment.align_exact(readings_df, rows_per_share=8)
    ) == to_multiset(expected)
    assert to_multiset(alignment.align_by_joins(readings_df)) == to_multiset(expected)


@pytest.mark.parametrize("distinct_values", [1, 7, 2000])
def test_skewed_key_is_spread_across_partitions(spark, distinct_values):
    other_series = dict.fromkeys(["temperature", "light", "humidity"], [(0, 1.0)])
    co2 = [(0, float(value % distinct_values)) for value in range(2000)]
    readings_df = create_readings_df(
        spark, pir=[(0, 0.0), (0, 0.0), (0, 3.0)], co2=co2, **other_series
    )
    aligned_df = alignment.align_exact(readings_df, rows_per_share=150)
    rows_per_partition = to_multiset(aligned_df.select(spark_partition_id()))
    assert rows_per_partition.total() == 6000
    assert max(rows_per_partition.values()) < 2000


def test_key_skewed_in_multiple_sensors_is_aggregated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CROWDED_READINGS", 6)
    monkeypatch.setattr(alignment, "READINGS_PER_PILE", 6)
    monkeypatch.setattr(alignment, "CROWD_SAMPLE", 1.0)
    counts = dict(zip(SENSORS, (8, 1, 15, 2, 13)))
    series = {
        s: [(9, 1.0), *((0, n % 5 or None) for n in range(counts[s]))] for s in SENSORS
    }
    readings_df = create_readings_df(spark, **series)
    aligned_df = alignment.align_exact(readings_df, rows_per_share=50)
    assert to_multiset(aligned_df) == to_multiset(alignment.align_by_joins(readings_df))
    assert (
        max(to_multiset(aligned_df.select(spark_partition_id())).values())
        < 8 * 15 * 2 * 13 / 3
    )


def test_each_sensor_table_has_its_own_value_column(spark, tmp_path):
    readings_df = create_readings_df(
        spark, temperature=[(0, 21.0), (0, None)], CO2=[(0, 1.0)]
    )
    tables = write_sensor_tables(readings_df, str(tmp_path))
    assert tables["temperature"].columns == ["temp_value", "room", "time"]
    assert [table.count() for table in tables.values()] == [0, 0, 2, 0, 0]


def test_as_of_join_looks_back_ten_seconds_across_midnight_without_lookahead(spark):
    readings_df = create_readings_df(
        spark,
        pir=[(3, 1.0)],
        co2=[(-7, 400.0), (-7, 410.0)],
        temperature=[(-8, 21.0)],
        light=[(4, 5.0)],
        humidity=[(1, 50.0), (2, 49.0), (3, NAN)],
    )
    expected = (1.0, 410.0, None, None, 49.0, at(3), "313")
    assert to_multiset(alignment.align_as_of(readings_df)) == to_multiset([expected])


def test_forward_fill_is_limited_to_under_one_minute(spark):
    resampled_df = alignment.resample_forward_fill(
        create_readings_df(spark, battery=[(-20, 1.0), (1, 2.0)])
    )
    expected = [(at(s), 1.0) for s in (-20, -10, 0)] + [
        (at(s), 2.0) for s in range(10, 70, 10)
    ]
    assert to_multiset(resampled_df.select("grid_time", "value")) == to_multiset(
        expected
    )


def test_clock_offsets_are_signed_and_robust_to_outliers(spark):
    def generate_series(offset, interval=5):
        return [(100 + offset + interval * n, 1.0) for n in range(10)]

    series = {
        "co2": generate_series(3),
        "light": generate_series(0),
        "humidity": generate_series(1) + generate_series(2)[:3],
    }
    offsets_df = alignment.compute_clock_offsets(
        create_readings_df(spark, pir=generate_series(1, 10), **series)
    )
    expected = [("co2", 2), ("light", -1), ("humidity", 0)]
    assert to_multiset(offsets_df.select("sensor", "offset_seconds")) == to_multiset(
        expected
    )


def test_motion_label_applies_for_ten_seconds_from_its_timestamp(spark):
    labels_df = create_dataframe(
        spark, [("313", at(-3), 1), ("313", at(2), 0)], f"{ROOM_TIME_FIELDS}, label INT"
    )
    expected = {-3.5: None, -3: 1, 1.9: 1, 2: 0, 11.9: 0, 12: None}
    messages_df = create_dataframe(
        spark, [("313", at(second)) for second in expected], ROOM_TIME_FIELDS
    )
    labelled_df = attach_labels(messages_df, labels_df).select("time", "label")
    assert to_multiset(labelled_df) == to_multiset(
        (at(second), label) for second, label in expected.items()
    )
