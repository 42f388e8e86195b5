"""Test that order-dependent operators give the same results for any bucketing or batch size."""

from random import Random

import numpy as np
import pytest

from roomtide.operators import series, usage
from roomtide.operators.lines import audit_files
from roomtide.operators.rolling import compute_rolling_statistics
from roomtide.operators.slices import BUCKET_SECONDS
from roomtide.schema import READINGS_SCHEMA
from roomtide.session import configured
from roomtide.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    to_multiset,
    create_dataframe,
    collect_rows,
)

LONG_SPAN_SECONDS = 3 * BUCKET_SECONDS


def make_series_rows(sensor, seconds, value=1.0):
    return [(at(second), value, "313", sensor) for second in seconds]


def test_stuck_run_spans_multiple_buckets(spark):
    long_run = range(-120, LONG_SPAN_SECONDS + 1, 60)
    run_after_gap = range(LONG_SPAN_SECONDS + 61, LONG_SPAN_SECONDS + 85)
    short_run = range(LONG_SPAN_SECONDS + 85, LONG_SPAN_SECONDS + 108)
    rows = make_series_rows("co2", [*long_run, *run_after_gap]) + make_series_rows(
        "co2", short_run, 2.0
    )
    rows += make_series_rows("co2", [30], NAN) + make_series_rows("co2", [60], 0.5)
    runs = series.find_stuck_runs(create_dataframe(spark, rows, READINGS_SCHEMA))
    expected = [
        (at(run[0]), at(run[-1]), len(run)) for run in (long_run, run_after_gap)
    ]
    assert to_multiset(runs.select("run_start", "run_end", "readings")) == to_multiset(
        expected
    )


def test_session_spans_buckets_and_computes_peak_co2_within_its_bounds(spark):
    motion_seconds = range(-100, LONG_SPAN_SECONDS, 120)
    last_motion = motion_seconds[-1]
    rows = make_series_rows(
        "pir", [*motion_seconds, last_motion + 121]
    ) + make_series_rows("pir", [0, 60], 0.0)
    rows += make_series_rows("co2", [BUCKET_SECONDS], 800.0) + make_series_rows(
        "co2", [-101, last_motion + 1], 999.0
    )
    assert to_multiset(
        usage.sessionize_occupancy(create_dataframe(spark, rows, READINGS_SCHEMA))
    ) == to_multiset(
        [
            (
                "313",
                at(-100),
                at(last_motion),
                len(motion_seconds),
                last_motion + 110,
                800.0,
            ),
            ("313", at(last_motion + 121), at(last_motion + 121), 1, 10, None),
        ]
    )


def test_sampling_gaps_must_exceed_three_periods_and_can_span_months(spark):
    rows = make_series_rows("co2", [-15, 0, 0, 16, 10**7 + 16]) + make_series_rows(
        "pir", [0, 30]
    )
    gaps = series.find_sampling_gaps(create_dataframe(spark, rows, READINGS_SCHEMA))
    expected = [(at(0), 16, 3), (at(16), 10**7, 2 * 10**6 - 1)]
    assert to_multiset(
        gaps.select("gap_start", "gap_seconds", "missed_readings")
    ) == to_multiset(expected)


def test_low_light_reading_is_overridden_only_at_same_timestamp(spark):
    rows = make_series_rows("pir", [0, 60], 0.0) + make_series_rows(
        "light", [59, 119], 100.0
    )
    rows += make_series_rows("light", [59, 87], 3.0)
    minutes = usage.lit_empty_minutes(create_dataframe(spark, rows, READINGS_SCHEMA))
    assert collect_rows(minutes.select("empty_minutes", "lit_empty_minutes")) == [
        (2, 1)
    ]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_rolling_windows_match_brute_force(spark, batch_rows):
    rng = Random(1)
    seconds = [*range(-350, 50), *rng.sample(range(50, 3000), 80)]
    values = {second: rng.uniform(1, 2) for second in sorted(seconds)} | {-340: 1e18}
    rows = [(at(second), value, "313", "co2") for second, value in values.items()]
    readings = create_dataframe(
        spark, rows + make_series_rows("CO2", seconds, -1.0), READINGS_SCHEMA
    )
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        result = sorted(
            row
            for row in collect_rows(compute_rolling_statistics(readings))
            if row[1] == "co2"
        )

    windows = [[values[s] for s in values if end - 300 < s <= end] for end in values]
    expected = [(len(w), np.mean(w), min(w), max(w), w[0]) for w in windows]
    np.testing.assert_allclose([row[4:] for row in result], expected, rtol=1e-12)


def test_file_audit_is_independent_of_slice_size(spark, office):
    lines = read_table(spark, office, "sensor_lines")
    assert_same_rows(audit_files(lines, lines_per_slice=3), audit_files(lines))
