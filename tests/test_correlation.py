"""Tests for blockwise pairwise statistics and the connected components that define zones."""

from random import Random

import numpy as np
import pytest

from roomtide.operators import correlation
from roomtide.operators.components import connected_components
from roomtide.operators.pairs import compute_partial_pair_stats
from roomtide.schema import WIDE_SCHEMA
from roomtide.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    create_dataframe,
    collect_rows,
    sql_twin,
)


def test_tiles_and_blocks_cover_each_room_pair_once(spark, office):
    changes_df = correlation.temperature_changes(
        read_table(spark, office, "sensor_readings")
    )
    correlations_df = correlation.compute_room_correlations(
        changes_df, members_per_tile=2, cells_per_block=50
    )
    assert_same_rows(
        correlations_df, run_duckdb_query(office, sql_twin("correlated_room_pairs"))
    )


def test_partial_stats_have_one_row_per_pair_and_shared_time_block(spark):
    ticks_by_room = {
        "a": range(100),
        "b": range(5, 15),
        "c": range(90, 93),
        "d": range(200, 300),
    }
    readings = [
        (room, tick, 1.0) for room in ticks_by_room for tick in ticks_by_room[room]
    ]
    readings = create_dataframe(
        spark, readings, "room STRING, tick BIGINT, value DOUBLE"
    )

    def count_shared_ticks(a, b, shared):
        return {"n": shared.sum(axis=0)}

    tiling_options = {"members_per_tile": 2, "cells_per_block": 40}
    partial_stats_df = compute_partial_pair_stats(
        readings, "tick", "room", count_shared_ticks, ["n"], **tiling_options
    )
    assert sorted(collect_rows(partial_stats_df.drop("n"))) == [
        ("a", "b", 5),
        ("a", "b", 5),
        ("a", "c", 3),
    ]


def test_correlation_is_numerically_stable_for_large_values_with_low_variance(spark):
    noise = np.random.default_rng(1).normal(size=(2, 200))
    co2 = 1e9 + noise[0]
    temperature = 1e9 + noise[0] + noise[1]
    rows = [
        (None if n % 3 else 0.0, x, y, 5.0, 50.0, at(n), "313")
        for n, (x, y) in enumerate(zip(co2, temperature))
    ]
    correlations_df = correlation.compute_sensor_correlations(
        create_dataframe(spark, rows, WIDE_SCHEMA)
    )
    coefficients = {
        (a, b): coefficient for _, a, b, _, coefficient in collect_rows(correlations_df)
    }
    assert coefficients["co2_value", "temp_value"] == pytest.approx(
        np.corrcoef(co2, temperature)[0, 1]
    )
    assert coefficients["co2_value", "light_value"] is None


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = [f"{node_id:03d}" for node_id in range(120)]
    Random(3).shuffle(nodes)
    chain, star = nodes[:80], nodes[80:]
    edges = [*zip(chain, chain[1:]), *[(star[0], node) for node in star]]
    roots = collect_rows(
        connected_components(create_dataframe(spark, edges, "a STRING, b STRING"))
    )
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert sorted(roots) == sorted(expected)
