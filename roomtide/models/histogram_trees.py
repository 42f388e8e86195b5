"""Histogram-based gradient boosting on binned features and an implicitly one-hot encoded room.

Spark ML densifies every training row, even a sparse vector, and scans all of its features at every
level of every tree. With hundreds of rooms that is a kilobyte per row. Here a row stores only its
room index: a split on a one-hot room feature is a one-vs-rest split, so per-room sums are
sufficient to evaluate it.

Each tree level is one Spark job, which sums the residuals per node and bin or room. The algorithm
matches ``GBTClassifier``: the first tree fits the labels as -1 and 1, later trees fit the gradient
of the logistic loss, and each node uses the split with the largest variance reduction. Margins are
cached between iterations, so the cost of a level does not depend on the number of earlier trees.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roomtide.models.tree_export import Node, Tree, as_spark_model

BLOCK_ROWS = 100_000
# Above this many partitions, histograms are merged on the executors before they reach the driver.
DIRECT_SUMS = 64
# Gains within this relative tolerance are tied. Ties go to the first feature and its lowest bin.
TIE = 1e-9
# A gain below this fraction of the mean squared residual is treated as floating-point error.
NOISE = 1e-15

# Feature, label and weight arrays for a batch of rows, plus margins from the trees fitted so far.
Block = tuple[list[np.ndarray], np.ndarray | None]


def fit_by_histograms(
    rows: DataFrame,
    bin_cols: Sequence[str],
    room_count: int,
    classifiers: Sequence[GBTClassifier],
) -> list[GBTClassificationModel]:
    """Fit GBT models on ``bin_cols`` and the one-hot ``room_index``, with the last room dropped.

    Returns one model per classifier, using its iteration count, depth and step size. ``maxBins``,
    the label column and the integer weight column are taken from the first classifier.
    """
    first_classifier = classifiers[0]
    cardinalities = dict.fromkeys(bin_cols, first_classifier.getMaxBins())
    if room_count > 1:
        cardinalities["room_index"] = room_count
    num_features = len(bin_cols) + max(room_count - 1, 0)
    columns = _to_column_blocks(
        rows.select(
            *cardinalities,
            first_classifier.getLabelCol(),
            first_classifier.getWeightCol(),
        )
    )
    blocks = columns.map(lambda arrays: (arrays, None)).persist(
        StorageLevel.MEMORY_AND_DISK
    )

    def fit(classifier: GBTClassifier) -> GBTClassificationModel:
        tree_weights = [1.0] + [classifier.getStepSize()] * (
            classifier.getMaxIter() - 1
        )
        trees = _boost(
            blocks,
            list(cardinalities.values()),
            len(bin_cols),
            tree_weights,
            classifier.getMaxDepth(),
        )
        return as_spark_model(
            rows.sparkSession, trees, tree_weights, num_features, classifier
        )

    try:
        return [fit(classifier) for classifier in classifiers]
    finally:
        blocks.unpersist()


def _boost(
    blocks: RDD,
    cardinalities: list[int],
    features: int,
    tree_weights: list[float],
    max_depth: int,
) -> list[Tree]:
    """Fit one tree per weight. The first ``features`` inputs in ``cardinalities`` are binned."""
    trees, cached_rdds, nonempty_bins = [], [], None
    try:
        for iteration in range(len(tree_weights)):
            if trees:
                blocks = blocks.map(
                    _make_margin_updater(trees[-1], tree_weights[iteration - 1])
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            trees.append(tree := [Node()])
            level_start = 0
            for depth in range(max(1, max_depth)):
                level_nodes = tree[level_start:]
                if not level_nodes:
                    break
                sums = _sum_histograms(
                    blocks.map(
                        _make_histogram_builder(tree, level_start, cardinalities)
                    )
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                if nonempty_bins is None:
                    nonempty_bins = [
                        np.flatnonzero(hist[:, 0])
                        for hist in _split_by_input(sums[0], cardinalities)
                    ]
                level_start = len(tree)
                for node, node_sums in zip(level_nodes, sums):
                    histograms = _split_by_input(node_sums, cardinalities)
                    node.sums = histograms[0].sum(axis=0)
                    if depth < max_depth:
                        _split_node(tree, node, histograms, nonempty_bins[:features])
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _to_column_blocks(rows: DataFrame) -> RDD:
    """Pack non-negative integer columns into blocks of NumPy arrays, downcasting each losslessly."""

    def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        downcast = [
            column.astype(np.min_scalar_type(column.max(initial=0)))
            for column in columns
        ]
        return pa.record_batch({"block": [pickle.dumps(downcast)]})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= BLOCK_ROWS:
                yield serialize_block(pending)
                pending = []
        if pending:
            yield serialize_block(pending)

    integer_df = rows.select([col(name).cast("long") for name in rows.columns])
    return integer_df.mapInArrow(build_blocks, "block BINARY").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _make_leaf_finder(tree: Tree) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Return a function mapping a block's columns to leaf IDs (a single ID for a root-only tree).

    This closure and those that use it capture only plain values, so executors do not need this
    library installed.
    """
    splits = [(node.column, node.value, node.by_room, node.left) for node in tree]

    def find_leaves(columns: list[np.ndarray], node_id: int = 0) -> np.ndarray:
        column, value, by_room, left_id = splits[node_id]
        if left_id is None:
            return np.array([node_id], np.min_scalar_type(len(splits)))
        goes_left = columns[column] == value if by_room else columns[column] <= value
        # Equivalent to np.where, but several times faster on uint8 arrays.
        right_leaves = find_leaves(columns, left_id + 1)
        return right_leaves ^ goes_left.view(np.uint8) * (
            find_leaves(columns, left_id) ^ right_leaves
        )

    return find_leaves


def _make_margin_updater(tree: Tree, step: float) -> Callable[[Block], Block]:
    """Return a function that adds a fitted tree's weighted predictions to a block's margins."""
    find_leaves = _make_leaf_finder(tree)
    predictions = np.array([node.mean for node in tree]) * step

    def update_margins(block: Block) -> Block:
        columns, margin = block
        delta = predictions.take(find_leaves(columns))
        return columns, delta if margin is None else margin + delta

    return update_margins


def _make_histogram_builder(
    tree: Tree, level_start: int, cardinalities: list[int]
) -> Callable[[Block], np.ndarray]:
    """Return a function that computes a block's ``Node.sums`` per node and input value.

    Only nodes from index ``level_start`` onward are included.
    """
    find_leaves = _make_leaf_finder(tree)
    num_groups = len(tree) - level_start + 1

    def build_histograms(block: Block) -> np.ndarray:
        (*columns, label, count), margin = block
        residual = sign = 2.0 * label - 1
        if margin is not None:
            residual = 4 * sign / (1 + np.exp(2 * sign * margin))
        weight = count.astype(float)
        terms = (weight, weight * residual, weight * residual * residual)
        # Rows that reached a leaf at an earlier level map to group 0, which is discarded.
        group_ids = np.maximum(
            find_leaves(columns).astype(np.intp) - level_start + 1, 0
        )
        histograms = []
        for values, num_bins in zip(columns, cardinalities):
            keys = group_ids * num_bins + values
            totals = np.column_stack(
                [np.bincount(keys, term, num_groups * num_bins) for term in terms]
            )
            histograms.append(totals.reshape(num_groups, num_bins, len(terms))[1:])
        return np.concatenate(histograms, axis=1)

    return build_histograms


def _sum_histograms(histograms: RDD) -> np.ndarray:
    merge = (
        histograms.reduce
        if histograms.getNumPartitions() <= DIRECT_SUMS
        else histograms.treeReduce
    )
    return merge(np.add)


def _split_by_input(sums: np.ndarray, cardinalities: list[int]) -> list[np.ndarray]:
    return np.split(sums, np.cumsum(cardinalities)[:-1])


def _split_node(
    tree: Tree,
    node: Node,
    histograms: list[np.ndarray],
    nonempty_bins: list[np.ndarray],
) -> None:
    """Apply the best split to ``node``, if any has a gain. ``nonempty_bins`` is per feature."""
    candidates = [hist.cumsum(axis=0) for hist in histograms[: len(nonempty_bins)]]
    candidates += [room_hist[:-1] for room_hist in histograms[len(nonempty_bins) :]]
    left = np.concatenate(candidates)
    right = node.sums - left
    weight, _, sum_squares = node.sums
    mean_diff = left[:, 1] / np.maximum(left[:, 0], 1) - right[:, 1] / np.maximum(
        right[:, 0], 1
    )
    gains = left[:, 0] * right[:, 0] * (mean_diff / weight) ** 2
    if gains.max() <= NOISE * sum_squares / weight:
        return

    best = int(np.argmax(gains >= gains.max() * (1 - TIE)))
    offsets = np.cumsum([0, *map(len, candidates)])
    node.column = int(np.searchsorted(offsets, best, side="right")) - 1
    node.value, node.gain, node.left = (
        best - int(offsets[node.column]),
        gains[best],
        len(tree),
    )
    if node.column < len(nonempty_bins):
        feature_bins = nonempty_bins[node.column]
        node.threshold = (node.value + feature_bins[feature_bins > node.value][0]) / 2
    tree += [Node(left[best]), Node(right[best])]
