"""Pairwise statistics between members, such as rooms, over their shared time steps (ticks).

A self-join would produce a row for each pair at each tick. Instead, time is split into blocks and
the members of each block into tiles, as in blocked matrix multiplication. A task reduces two tiles
of one block to partial sums with NumPy, so a pair has one row per block in which it shares ticks.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from roomtide.operators.skew import skew_aware_aggregate

MEMBERS_PER_TILE = 256
CELLS_PER_BLOCK = 2_000_000

# Takes the values of one member (ticks x 1), those of the n members it is paired with (ticks x n,
# NaN for missing ticks) and the mask of shared ticks. Returns each statistic for every pair.
Kernel = Callable[
    [dict[str, np.ndarray], dict[str, np.ndarray], np.ndarray], dict[str, np.ndarray]
]


def compute_partial_pair_stats(
    rows: DataFrame,
    tick_col: str,
    member_col: str,
    kernel: Kernel,
    statistics: Sequence[str],
    members_per_tile: int = MEMBERS_PER_TILE,
    cells_per_block: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Return the ``shared`` tick count and ``statistics`` per block and pair of members.

    Pairs are ordered so that ``member_a`` < ``member_b``. ``rows`` must have one row per integer
    ``tick_col`` and ``member_col``. Its other columns are the numeric inputs to ``kernel`` and
    must not be null.
    """
    value_cols = rows.drop(tick_col, member_col).columns
    ticks_per_block = max(1, cells_per_block // (2 * members_per_tile))
    rows = rows.withColumn("block", floor(col(tick_col) / ticks_per_block))
    tile_count = ceil(count_distinct(member_col) / members_per_tile).alias("tiles")

    def compute_block_stats(group_key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, low_tile, high_tile = group_key
        col_idx, members = pd.factorize(block[member_col], sort=True)
        row_idx = pd.factorize(block[tick_col])[0]
        member_tiles = np.empty(len(members))
        member_tiles[col_idx] = block["tile"]
        matrices = {
            name: np.full((row_idx.max() + 1, len(members)), np.nan)
            for name in value_cols
        }
        for name, matrix in matrices.items():
            matrix[row_idx, col_idx] = block[name]
        has_value = ~np.isnan(matrices[value_cols[0]])

        results = []
        for a in range(len(members)):
            a_ticks = np.flatnonzero(has_value[:, a])
            # Same-tile pairs are computed only in the group that pairs the tile with itself.
            in_group = (member_tiles != member_tiles[a]) | (low_tile == high_tile)
            b_idx = np.flatnonzero(in_group & has_value[a_ticks].any(axis=0))
            b_idx = b_idx[b_idx > a]
            submatrix_idx = np.ix_(a_ticks, b_idx)
            a_values = {
                name: matrix[a_ticks, a, None] for name, matrix in matrices.items()
            }
            b_values = {
                name: matrix[submatrix_idx] for name, matrix in matrices.items()
            }
            results.append(
                {
                    "member_a": np.full(len(b_idx), members[a], dtype=object),
                    "member_b": members[b_idx],
                    "shared": has_value[submatrix_idx].sum(axis=0),
                    **kernel(a_values, b_values, has_value[submatrix_idx]),
                }
            )
        return pd.DataFrame(
            {name: np.concatenate([r[name] for r in results]) for name in results[0]}
        )

    fields = ", ".join(f"{name} DOUBLE" for name in statistics)
    return (
        rows.join(skew_aware_aggregate(rows, ["block"], tile_count), "block")
        .withColumn("tile", pmod(xxhash64(member_col), "tiles"))
        .withColumn("other_tile", explode(sequence(lit(0), col("tiles") - 1)))
        .groupBy(
            "block",
            least("tile", "other_tile").alias("low_tile"),
            greatest("tile", "other_tile").alias("high_tile"),
        )
        .applyInPandas(
            compute_block_stats,
            f"member_a STRING, member_b STRING, shared BIGINT, {fields}",
        )
    )
