"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from tests.support import JOBS, assert_same_rows, run_duckdb_query, sql_twin


@pytest.mark.parametrize("tables", ["office", "sample", "empty"])
@pytest.mark.parametrize("name", list(filter(sql_twin, JOBS)))
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_duckdb_query(data_dir, sql_twin(name))
    assert (
        expected.num_rows or tables != "office"
    ), "the office must give every job work"
    assert_same_rows(JOBS[name](spark, data_dir), expected)
