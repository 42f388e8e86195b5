"""Tests that train/test splits keep all rows, meet the target ratio and ignore partitioning."""

import math

import pytest

from roomtide.operators import splits
from roomtide.plans import preparation
from roomtide.schema import ROOM_TIME_FIELDS
from roomtide.session import configured
from roomtide.sources.tables import read_table
from tests.support import at, to_multiset, create_dataframe, collect_rows, write_tables


def assert_split_ratio(split_df):
    counts = to_multiset(split_df.select("split"))
    assert (
        abs(counts["train",] - 0.8 * counts.total())
        <= 2 * math.sqrt(counts.total()) + 1
    )


@pytest.mark.parametrize("split", [splits.random_split, splits.random_split_in_place])
def test_random_split_preserves_rows_and_splits_duplicates(
    spark, office_rows, tmp_path, split
):
    duplicates = 2000 * [(0.0, 400.0, 21.0, 3.0, 50.0, at(0), "copied")]
    rows = office_rows["room_snapshots"] + duplicates
    df = split(
        read_table(spark, write_tables(tmp_path, room_snapshots=rows), "room_snapshots")
    )
    assert to_multiset(df.drop("split")) == to_multiset(rows)
    assert_split_ratio(df.filter("room = 'copied'"))
    assert_split_ratio(df.filter("room <> 'copied'"))


def test_random_split_depends_on_seed_not_partitioning(spark, office):
    df = read_table(spark, office, "room_snapshots")
    baseline = to_multiset(splits.random_split(df))
    assert to_multiset(splits.random_split(df.repartition(5))) == baseline
    assert to_multiset(splits.random_split(df, seed=1)) != baseline

    in_place_baseline = to_multiset(preparation.random_split(spark, office))
    with configured(spark, "spark.sql.files.maxPartitionBytes", 2000):
        assert to_multiset(preparation.random_split(spark, office)) == in_place_baseline


@pytest.mark.parametrize(
    ("seconds", "train_rows"),
    [([0], 1), ([0, 0, 0], 3), (range(6), 5), ([0, 1, 2, 3, 4, 4], 6)],
)
def test_chronological_split_keeps_equal_timestamps_together(
    spark, seconds, train_rows
):
    df = create_dataframe(
        spark, [("313", at(second)) for second in seconds], ROOM_TIME_FIELDS
    )
    split_df = splits.chronological_split(df)
    assert to_multiset(split_df) == to_multiset(
        splits.ranked_split(df).drop("time_rank")
    )
    assert splits.side(split_df, "train").count() == train_rows


def test_leakage_matches_brute_force(spark, office):
    methods = {
        "random": preparation.random_split,
        "stable_key": preparation.stable_key_split,
        "chronological": preparation.chronological_split,
    }
    expected = []
    for method, job in methods.items():
        rows = collect_rows(
            job(spark, office).selectExpr("room", "unix_seconds(time)", "split")
        )
        train_keys = [
            (room, second) for room, second, split in rows if split == "train"
        ]
        gaps = [
            min(
                (abs(second - other) for r, other in train_keys if r == room),
                default=math.inf,
            )
            for room, second, split in rows
            if split == "test"
        ]
        near_count = sum(gap <= 60 for gap in gaps)
        expected.append(
            (method, len(gaps), gaps.count(0), near_count, near_count / len(gaps))
        )
    assert to_multiset(preparation.split_leakage(spark, office)) == to_multiset(
        expected
    )
