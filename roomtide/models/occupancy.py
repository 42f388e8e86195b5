"""The occupancy model: gradient-boosted trees on four sensor features and the room."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct, tanh, transform, when

from roomtide.functions.numbers import all_finite
from roomtide.functions.occupancy import prediction_of
from roomtide.functions.text import evaluate_once
from roomtide.models.features import fit_binner, fit_indexer, vector_stages
from roomtide.models.histogram_trees import fit_by_histograms
from roomtide.schema import FEATURES, SEED
from roomtide.session import cached, run_concurrently, estimate_task_count
from roomtide.sources.storage import TempTables, check_safe_to_overwrite

log = logging.getLogger(__name__)

# Largest training matrix (rows x features) to fit with Spark ML, which starts up faster but stores
# the matrix densely.
MAX_DENSE_NUMBERS = 32_000_000

# Takes a DataFrame with a ``features`` vector; returns it transformed, plus the output columns.
Evaluation = Callable[[DataFrame], tuple[DataFrame, list[Column]]]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters and input columns for gradient boosting with logistic loss.

    With ``index_label``, a pipeline stage indexes the labels by frequency, and the trees predict
    that index. Unlabelled rows are then used to fit the room indexer, but not the trees.
    """

    rounds: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    max_bins: int = 32
    seed: int = SEED
    features: Sequence[str] = FEATURES
    use_room: bool = True
    index_label: bool = False

    def classifier(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            maxBins=self.max_bins,
            lossType="logistic",
            seed=self.seed,
        )


class OccupancyModel:
    """A fitted Spark ML pipeline that scores batch and streaming data without dropping rows.

    The underlying pipeline fails on unseen rooms and silently drops rows with missing features.
    This wrapper keeps both, with a null probability. Only the underlying pipeline is saved, so
    ``PipelineModel.load`` can read it without this library. An externally fitted pipeline of
    indexer, encoder, assembler and boosted trees can be loaded as well.
    """

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        stages = pipeline.stages
        self._trees = _find_stage(stages, GBTClassificationModel)
        self._encoding = stages[
            : stages.index(_find_stage(stages, VectorAssembler)) + 1
        ]
        self._room_indexer = _find_stage(self._encoding, StringIndexerModel)
        self._label_indexer = _find_stage(
            stages[len(self._encoding) :], StringIndexerModel
        )

    @classmethod
    def fit(cls, rows: DataFrame, boosting: Boosting = Boosting()) -> Self:
        """Fit on trainable labelled rows. If there are none, every score will be null.

        Rows with the same room, label and feature bins are indistinguishable to the trees. They are
        aggregated into one row weighted by their count, which yields the same trees. The many
        boosting passes therefore scan a table whose size is bounded by the bin and room counts.
        """
        return cls.fit_depths(rows, [boosting.max_depth], boosting)[0]

    @classmethod
    def fit_depths(
        cls, rows: DataFrame, depths: Sequence[int], boosting: Boosting = Boosting()
    ) -> list[Self]:
        """Fit one model per depth, as in ``fit``, binning and aggregating the rows only once."""
        binner = fit_binner(rows, boosting.features, boosting.max_bins)
        bin_cols = binner.getOutputCols()
        # The cast drops the metadata that would make the trees treat bins as unordered categories.
        binned = binner.transform(rows).withColumns(
            {n: col(n).cast("int") for n in bin_cols}
        )
        group_cols = [*bin_cols, "label", *(["room"] if boosting.use_room else [])]
        with TempTables(rows.sparkSession, "training-cells") as temp_tables:
            weighted_rows = temp_tables.add(binned.groupBy(*group_cols).count())
            encoding = [fit_indexer(weighted_rows, "room")] if boosting.use_room else []
            room_count = len(encoding[0].labels) if encoding else 0
            encoding += vector_stages(bin_cols, room_count, "error")
            if boosting.index_label:
                encoding.append(fit_indexer(weighted_rows, "label", on_invalid="skip"))
            labelled = weighted_rows.dropna(subset="label")
            tree_stages = _grow_trees(
                labelled, bin_cols, room_count, encoding, boosting, depths
            )
        return [
            cls(PipelineModel([binner, *encoding, *trees])) for trees in tree_stages
        ]

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the pipeline, overwriting any existing one at ``path``."""
        check_safe_to_overwrite(SparkSession.active(), path, content="metadata")
        self.pipeline.write().overwrite().save(path)

    @cached_property
    def rooms(self) -> list[str] | None:
        """The rooms seen in training, or None if the model scores any room."""
        return self._room_indexer.labels if self._room_indexer else None

    @cached_property
    def labels(self) -> list[int]:
        """The labels, ordered by class index."""
        labels = self._label_indexer.labels if self._label_indexer else ["0", "1"]
        return [int(float(label)) for label in labels]

    @cached_property
    def features(self) -> list[str]:
        """The numeric feature columns that the model requires."""
        binner = _find_stage(self._encoding, Bucketizer)
        return binner.getInputCols() if binner else list(FEATURES)

    def score(self, rows: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add ``known_room`` and the motion probability as ``output_col``. No label is required."""
        motion_index = self.labels.index(1) if 1 in self.labels else 1

        def predict_probability(vectors: DataFrame) -> tuple[DataFrame, list[Column]]:
            return self._trees.transform(vectors), [
                vector_to_array(col("probability"))[motion_index]
            ]

        return self._add(rows, [output_col], predict_probability)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction``, which is 1.0 for activity and 0.0 for none."""
        return (
            self.score(rows)
            .drop("known_room")
            .withColumn("prediction", prediction_of())
        )

    def score_in_stages(self, rows: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Add ``known_room`` and, for each tree count n, ``probability_<n>`` from the first n trees.

        Boosting never modifies earlier trees, so this equals the score of a model with n trees.
        """

        def predict_staged(vectors: DataFrame) -> tuple[DataFrame, list[Column]]:
            margins = [lit(0.0)]
            boundaries = sorted({0, *tree_counts})
            for start, stop in pairwise(boundaries):
                scored = _build_ensemble_stage(self._trees, start, stop).transform(
                    vectors
                )
                name, margin = f"margin_{stop}", margins[-1] + col("vote")
                vectors = scored.withColumn(name, margin).drop("vote")
                margins.append(col(name))
            probabilities = transform(
                array(*margins), lambda margin: 0.5 + 0.5 * tanh(margin)
            )
            outputs = [col("chances")[boundaries.index(count)] for count in tree_counts]
            return vectors.withColumn("chances", probabilities), outputs

        return self._add(
            rows, [f"probability_{count}" for count in tree_counts], predict_staged
        )

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances, summing the one-hot room features as ``room``."""
        values = (
            self._trees.featureImportances.toArray().tolist() if self._trees else []
        )
        importances = dict.fromkeys(self.features, 0.0) | dict(
            zip(self.features, values)
        )
        return {**importances, "room": sum(values[len(importances) :], 0.0)}

    def _with_known_room(self, rows: DataFrame) -> DataFrame:
        """Add ``known_room``. In "keep" mode, unseen and null rooms get index ``len(self.rooms)``."""
        if not self.rooms:
            return rows.withColumn("known_room", lit(self.rooms is None))
        indexer = (
            self._room_indexer.copy()
            .setHandleInvalid("keep")
            .setOutputCol("known_room")
        )
        indexed = indexer.transform(rows.drop("known_room"))
        return indexed.withColumn("known_room", col("known_room") < len(self.rooms))

    def _add(
        self, rows: DataFrame, names: Sequence[str], evaluate: Evaluation
    ) -> DataFrame:
        """Apply ``evaluate`` to the feature vectors and add its outputs as ``names``, in one pass.

        Rows that cannot be scored go through the stages with placeholder inputs and have their
        outputs set to null afterwards. This avoids the second scan that a filter and union needs.
        """
        rows = self._with_known_room(rows.drop(*names))
        if not self._trees:
            return rows.withColumns(dict.fromkeys(names, lit(None).cast("double")))

        scorable = col("scorable")
        placeholders = dict.fromkeys(self.features, 0.0)
        if self.rooms:
            placeholders["room"] = self.rooms[0]
        has_valid_inputs = col("known_room") & all_finite(self.features)
        values = {
            n: when(scorable, col(n)).otherwise(x) for n, x in placeholders.items()
        }
        # If inlined into the stages' filters, the inputs would generate a method too large to JIT.
        inputs = rows.withColumn("scorable", has_valid_inputs).select(
            struct(*rows.columns).alias("row"), scorable, evaluate_once(**values)
        )
        scored, outputs = evaluate(PipelineModel(self._encoding).transform(inputs))
        masked = [
            when(scorable, output).alias(name) for name, output in zip(names, outputs)
        ]
        return scored.select("row.*", *masked)


def _grow_trees(
    weighted_rows: DataFrame,
    bin_cols: list[str],
    room_count: int,
    encoding: list,
    boosting: Boosting,
    depths: Sequence[int],
) -> list[list]:
    """Return one list per depth with the fitted GBT stage, or empty without training data."""
    if not (row_count := weighted_rows.count()):
        log.warning("no rows to train on; every probability will be null")
        return [[] for _ in depths]
    # A deterministic row order makes the trees independent of the input partitioning.
    key_cols = weighted_rows.drop("count").columns
    partitioned = weighted_rows.repartition(
        estimate_task_count(weighted_rows.sparkSession, row_count), *key_cols
    )
    vectors = PipelineModel(encoding).transform(
        partitioned.sortWithinPartitions(*key_cols)
    )
    label_col = "label_index" if boosting.index_label else "label"
    classifiers = [
        boosting.classifier()
        .setMaxDepth(depth)
        .setLabelCol(label_col)
        .setWeightCol("count")
        for depth in depths
    ]
    if row_count * (len(bin_cols) + room_count) > MAX_DENSE_NUMBERS:
        return [
            [trees]
            for trees in fit_by_histograms(vectors, bin_cols, room_count, classifiers)
        ]
    with cached(
        vectors.select("features", col(label_col).cast("int"), "count")
    ) as train_df:
        fit_tasks = [partial(classifier.fit, train_df) for classifier in classifiers]
        return [
            [trees] for trees in run_concurrently(weighted_rows.sparkSession, fit_tasks)
        ]


def _build_ensemble_stage(
    model: GBTClassificationModel, start: int, stop: int
) -> GBTRegressionModel:
    """Build a stage that adds ``vote``, the weighted sum of the predictions of trees ``start:stop``.

    Every stage deserializes each row's vector again, which costs far more than traversing a tree.
    """
    if not 0 <= start < stop <= model.getNumTrees:
        raise IndexError(f"the model has {model.getNumTrees} trees")
    # The constructor that takes fitted trees is only available in Spark ML's JVM API.
    java_class = (
        SparkSession.active()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    )
    trees = model._java_obj.trees()
    weights = model._java_obj.treeWeights()
    java_model = java_class(
        f"{model.uid}_{start}_{stop}", trees[start:stop], weights[start:stop]
    )
    return (
        GBTRegressionModel(java_model)
        ._resetUid(java_model.uid())
        .setPredictionCol("vote")
    )


def _find_stage(stages: Sequence, kind: type):
    return next((stage for stage in stages if isinstance(stage, kind)), None)
