"""Tests that jobs without reference SQL run on empty tables and produce no spurious rows."""

import pytest

from tests.support import JOBS, collect_rows, sql_twin

# These jobs report on a fixed set of items, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "approx_chronological_cut": 1,
    "feature_importance": 5,
    "files_to_topics_end_to_end": 1,
    "tune_boosted_trees": 12,
}


@pytest.mark.parametrize("name", [name for name in JOBS if not sql_twin(name)])
def test_job_runs_on_empty_tables(spark, empty, name):
    rows = collect_rows(JOBS[name](spark, empty))
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    if name == "files_to_topics_end_to_end":
        assert rows == [(0,) * 10]
