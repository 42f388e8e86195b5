"""Export trees to Spark ML's persistence format, so that they score and save like native models."""

from dataclasses import dataclass
from json import dumps
from time import time_ns

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from roomtide.sources.storage import TempTables, write_record
from roomtide.sources.tables import create_literal_df

_TREE_SCHEMA = "treeID INT, metadata STRING, weights DOUBLE"
_NODE_SCHEMA = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, impurity: DOUBLE, "
    "impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT, gain: DOUBLE, "
    "leftChild: INT, rightChild: INT, split: "
    "STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>>"
)


@dataclass
class Node:
    """A regression tree node.

    ``sums`` holds the total row weight and the weighted sums of residuals and squared residuals.

    An internal node routes a row to node ``left`` if its ``column`` is a bin up to ``value`` (and so
    below ``threshold``) or, for a room split, equals ``value``. Other rows go to node ``left + 1``.
    """

    sums: np.ndarray | None = None
    left: int | None = None
    column: int = 0
    value: int = 0
    threshold: float | None = None
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0])

    @property
    def by_room(self) -> bool:
        return self.threshold is None


# The root is at index 0, and every node precedes its children.
Tree = list[Node]


def as_spark_model(
    spark: SparkSession,
    trees: list[Tree],
    tree_weights: list[float],
    num_features: int,
    classifier: GBTClassifier,
) -> GBTClassificationModel:
    """Convert weighted trees to a Spark ML model with the parameters of ``classifier``."""

    def build_metadata(class_name: str, uid: str, parameters: dict) -> dict:
        return {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": time_ns() // 1_000_000,
            "sparkVersion": spark.version,
            "uid": uid,
            "paramMap": parameters,
            "defaultParamMap": {},
        }

    parameters = {
        parameter.name: value
        for parameter, value in classifier.extractParamMap().items()
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", classifier.uid, parameters
    )
    model_metadata |= {"numFeatures": num_features, "numTrees": len(trees)}
    tree_rows = [
        (
            n,
            dumps(
                build_metadata(
                    "regression.DecisionTreeRegressionModel",
                    f"{classifier.uid}_{n}",
                    {},
                )
            ),
            weight,
        )
        for n, weight in enumerate(tree_weights)
    ]
    node_rows = [
        (n, _node_row(*node))
        for n, tree in enumerate(trees)
        for node in enumerate(tree)
    ]
    with TempTables(spark, "trees") as temp_tables:
        model_dir = temp_tables.folder()
        write_record(spark, f"{model_dir}/metadata/part-00000", model_metadata)
        create_literal_df(spark, tree_rows, _TREE_SCHEMA).write.parquet(
            f"{model_dir}/treesMetadata"
        )
        spark.createDataFrame(node_rows, _NODE_SCHEMA).write.parquet(
            f"{model_dir}/data"
        )
        return GBTClassificationModel.load(model_dir)


def _node_row(node_id: int, node: Node) -> tuple:
    weight, _, sum_squares = sums = node.sums.tolist()
    summary = (
        node_id,
        node.mean,
        max(sum_squares / weight - node.mean**2, 0.0),
        sums,
        round(weight),
    )
    if node.left is None:
        return *summary, -1.0, -1, -1, (-1, [], -1)
    if node.by_room:
        split = (node.column + node.value, [1.0], 2)
    else:
        split = (node.column, [float(node.threshold)], -1)
    return *summary, float(node.gain), node.left, node.left + 1, split
