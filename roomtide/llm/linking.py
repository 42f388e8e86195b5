"""Candidate tiling and connected-component helpers shared by both near-duplicate operators."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    signum,
    when,
    xxhash64,
)

from roomtide.llm.tasks import Batches, map_batches
from roomtide.operators.components import connected_components

# A tile compares either its LEFT rows with its RIGHT rows, or its WITHIN rows with each other.
LEFT, WITHIN, RIGHT = -1, 0, 1
LINKS_PER_TASK = 1_000_000


def assign_tiles(
    df: DataFrame,
    keys: list[str],
    block: Column,
    n_active_blocks: Column,
    n_blocks: Column,
) -> DataFrame:
    """Add ``tile`` and ``side``, replicating rows so each block pair in a group is compared once.

    This splits a group of any size into tasks of two blocks each. Blocks are numbered from 0. Those
    from ``n_active_blocks`` on are known to be connected and are not compared with each other.
    """
    n_partners = when(block < n_active_blocks, n_blocks).otherwise(n_active_blocks)
    partner = col("partner")
    return (
        df.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn(
            "tile", xxhash64(*keys, least(block, partner), greatest(block, partner))
        )
        .withColumn("side", signum(block - partner).cast("int"))
        .drop("partner")
    )


def label_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label ``count`` nodes with the smallest node in their component, given edges ``(a, b)``."""
    root = np.arange(count)
    while (is_unmerged := root[a] != root[b]).any():
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component.

    ``links`` is a materialized edge list with columns ``a`` and ``b``. Each task first contracts
    the edges in its partition, which reduces the number of distributed iterations.
    """

    def contract_edges(batches: Batches):
        if local_batches := list(batches):
            edges = pa.concat_batches(local_batches)
            ids, nodes = np.unique(
                np.concatenate([edges["a"], edges["b"]]), return_inverse=True
            )
            yield {"a": ids, "b": ids[label_components(len(ids), *np.split(nodes, 2))]}

    n_partitions = max(1, math.ceil(links.count() / LINKS_PER_TASK))
    contracted = map_batches(
        links.select("a", "b").repartition(n_partitions),
        contract_edges,
        "a long, b long",
    )
    return connected_components(contracted).withColumnRenamed("node", "id")


def with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` for each ``id`` using ``find_component_roots`` output."""
    return (
        rows.join(roots, "id", "left")
        .withColumns({"component_id": coalesce("root", "id"), "kept": isnull("root")})
        .drop("root")
    )
