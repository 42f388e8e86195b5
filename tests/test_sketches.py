"""Test that approximate results stay within error bounds, even when sketches reach capacity."""

import numpy as np
import pandas as pd
import pytest

from roomtide.functions.clock import DAY
from roomtide.plans import evaluation, preparation, profiling
from roomtide.sources.tables import read_table
from tests.support import at, compute_rank_auc, collect_rows, to_pandas, write_tables


@pytest.fixture(scope="module")
def crowded(office_rows, tmp_path_factory):
    """Write the office data plus a high-volume series and a model version with near-zero scores."""
    rng = np.random.default_rng(5)
    values = rng.lognormal(6, 1, 60_000)
    high_volume_readings = [
        (at(5 * DAY + 50 * n), value, "busy", "co2") for n, value in enumerate(values)
    ]
    near_zero_scores = [
        ("timid", "313", at(200 * n), rng.uniform(0, 1e-5) * (1 + label), int(label))
        for n, label in enumerate(rng.random(20_000) < 0.1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        sensor_readings=office_rows["sensor_readings"] + high_volume_readings,
        score_log=office_rows["score_log"] + near_zero_scores,
    )


def rollup_groups(
    pdf: pd.DataFrame, outer_col: str, inner_col: str
) -> dict[tuple, pd.DataFrame]:
    """Group rows by (outer key, inner key), adding subtotal groups keyed by (outer key, None)."""
    pdf = pdf.assign(
        month=[time.date().replace(day=1) for time in pdf.time.fillna(at(0))]
    )
    subtotal_groups = {(key, None): group for key, group in pdf.groupby(outer_col)}
    return dict(list(pdf.groupby([outer_col, inner_col]))) | subtotal_groups


def assert_near_quantile(values: pd.Series, estimate, quantile: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_quantiles_are_within_tolerance(spark, crowded):
    pdf = to_pandas(read_table(spark, crowded, "sensor_readings"))
    groups = rollup_groups(
        pdf[pdf.room.notna() & np.isfinite(pdf.value)], "sensor", "room"
    )
    result = collect_rows(profiling.approx_reading_quantiles(spark, crowded))
    assert len(result) == 5 * len(groups)
    for sensor, room, pct, value_count, estimate in result:
        assert value_count == len(groups[sensor, room])
        assert_near_quantile(groups[sensor, room].value, estimate, pct / 100)


def test_approx_distinct_counts_are_within_tolerance(spark, crowded):
    pdf = to_pandas(read_table(spark, crowded, "sensor_readings"))
    groups = rollup_groups(pdf.dropna(subset=["room", "time"]), "sensor", "month")
    result = collect_rows(profiling.approx_distinct_moments(spark, crowded))
    assert len(result) == len(groups)
    for sensor, month, row_count, distinct_rooms, distinct_room_times in result:
        group = groups[sensor, month]
        assert (row_count, distinct_rooms) == (len(group), group.room.nunique())
        assert distinct_room_times == pytest.approx(
            len(group.drop_duplicates(["room", "time"])), rel=0.05
        )


def test_approx_chronological_cutoff_is_within_tolerance(spark, crowded, empty):
    times = to_pandas(read_table(spark, crowded, "sensor_readings")).time.dropna()
    ((total, cutoff, train_count, test_count),) = collect_rows(
        preparation.approx_chronological_cut(spark, crowded)
    )
    assert_near_quantile(times, cutoff, 0.8)
    assert (total, train_count, test_count) == (
        len(times),
        (times <= cutoff).sum(),
        (times > cutoff).sum(),
    )
    assert collect_rows(preparation.approx_chronological_cut(spark, empty)) == [
        (0, None, 0, 0)
    ]


def test_approx_area_under_roc_is_within_tolerance(spark, crowded):
    pdf = to_pandas(read_table(spark, crowded, "score_log"))
    pdf = pdf[pdf.label.isin([0, 1]) & pdf.probability.between(0, 1)]
    groups = rollup_groups(pdf, "model_version", "month")
    result = collect_rows(evaluation.approx_area_under_roc(spark, crowded))
    assert len(result) == len(groups)
    for version, month, positives, negatives, estimate in result:
        group = groups[version, month]
        assert (positives, negatives) == (
            group.label.sum(),
            len(group) - group.label.sum(),
        )
        if positives and negatives:
            assert estimate == pytest.approx(
                compute_rank_auc(group.label, group.probability), abs=0.005
            )
        else:
            assert estimate is None
