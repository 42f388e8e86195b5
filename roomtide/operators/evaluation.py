"""Evaluation metrics for scored rows with a ``probability`` and a ``label``.

Exact curves avoid a global sort. They count rows per distinct probability and compute running
totals over quantile buckets, so even one very large model version is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from roomtide.functions.clock import utc_month
from roomtide.functions.numbers import fraction_sort_key
from roomtide.functions.occupancy import is_active
from roomtide.operators.slices import assign_quantile_buckets, add_running_totals

VERSION_KEYS = ("model_version",)
CALIBRATION_BINS = 10
QUANTILES_PER_CLASS = 500


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with a binary label and a probability in [0, 1]."""
    return scores.filter(col("label").isin(0, 1) & col("probability").between(0, 1))


def _class_counts() -> tuple[Column, Column]:
    label = col("label")
    return count_if(label == 1).alias("positives"), count_if(label == 0).alias(
        "negatives"
    )


def _count_by_threshold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each class per group and probability, with running (at or above) and group totals."""
    valid_scores = filter_valid_scores(scores)
    counts = valid_scores.groupBy(*keys, "probability").agg(*_class_counts())
    bucketed = assign_quantile_buckets(counts, "probability", population=valid_scores)
    return add_running_totals(
        bucketed, keys, "probability", ["positives", "negatives"], descending=True
    )


def _auc_expr() -> Column:
    """Aggregate the fraction of correctly ranked (positive, negative) pairs; ties count as 0.5."""
    positives_above = col("running_positives") - col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("negatives") * positives_above), pair_count)


def compute_auc(scores: DataFrame, keys: Sequence[str] = VERSION_KEYS) -> DataFrame:
    """Compute the exact ROC AUC for each group, or null if either class is absent."""
    totals = (
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    )
    return (
        _count_by_threshold(scores, keys)
        .groupBy(*keys)
        .agg(*totals, _auc_expr().alias("auc"))
    )


def compute_overall_auc(scores: DataFrame) -> float | None:
    return compute_auc(scores, keys=()).first()["auc"]


def roc_curve(scores: DataFrame, keys: Sequence[str] = VERSION_KEYS) -> DataFrame:
    """Return every point on each group's ROC and precision-recall curves."""
    tp = col("running_positives")
    fp = col("running_negatives")
    return _count_by_threshold(scores, keys).select(
        *keys,
        col("probability").alias("threshold"),
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        try_divide(tp, "total_positives").alias("true_positive_rate"),
        try_divide(fp, "total_negatives").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision_value"),
    )


def _f1_expr() -> Column:
    twice_tp = 2 * col("tp")
    return try_divide(twice_tp, twice_tp + col("fp") + col("fn")).alias("f1")


def best_threshold(
    scores: DataFrame, keys: Sequence[str] = (*VERSION_KEYS, "room")
) -> DataFrame:
    """Return the threshold that maximizes F1 for each group with positives (the highest on ties)."""
    tp = col("running_positives")
    fp = col("running_negatives")
    candidate = struct(
        fraction_sort_key(tp, tp + fp + col("total_positives")).alias("half_f1"),
        col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (col("total_positives") - tp).alias("fn"),
    )
    # A threshold that adds only false positives cannot improve on the next higher threshold.
    candidate_thresholds = _count_by_threshold(scores, keys).filter(
        col("positives") > 0
    )
    best = candidate_thresholds.groupBy(*keys).agg(F.max(candidate).alias("best"))
    return best.select(*keys, "best.*").drop("half_f1").select("*", _f1_expr())


def compute_confusion_metrics(grouped_scores: GroupedData) -> DataFrame:
    """Compute the confusion matrix and derived metrics per group of ``filter_valid_scores`` rows."""
    predicted = is_active()
    actual = col("label") == 1
    conditions = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    tp, fp, fn, tn = map(col, conditions)
    return grouped_scores.agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    ).select(
        "*",
        ((tp + tn) / (tp + fp + fn + tn)).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision_value"),
        try_divide(tp, tp + fn).alias("recall_value"),
        _f1_expr(),
    )


def confusion_by_room(scores: DataFrame) -> DataFrame:
    """Compute confusion metrics per version and room, plus a rollup per version (null room)."""
    keys = [*VERSION_KEYS, "room"]
    return compute_confusion_metrics(
        filter_valid_scores(scores).groupingSets([keys, list(VERSION_KEYS)], *keys)
    )


def compute_monthly_metrics(scores: DataFrame) -> DataFrame:
    """Compute confusion metrics and the exact ROC AUC for each UTC month."""
    valid_scores = filter_valid_scores(scores).withColumn(
        "month_start", utc_month("time")
    )
    monthly_auc = compute_auc(valid_scores, ["month_start"]).select(
        "month_start", "auc"
    )
    return compute_confusion_metrics(valid_scores.groupBy("month_start")).join(
        monthly_auc, "month_start"
    )


def compute_calibration(
    scores: DataFrame, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed occupancy in equal-width probability bins."""
    probability = col("probability")
    bin_index = sum(
        (probability >= edge / num_bins).cast("int") for edge in range(1, num_bins)
    )
    error = probability - col("label")
    return (
        filter_valid_scores(scores)
        .groupBy("model_version", bin_index.alias("band"))
        .agg(
            count("*").alias("row_count"),
            avg(probability).alias("mean_probability"),
            avg("label").alias("occupied_share"),
            avg(error * error).alias("brier_score"),
        )
    )


def compare_versions(scores: DataFrame) -> DataFrame:
    """Compare each pair of model versions on the (room, time) keys that both scored.

    One prediction per version is collected for each key, so pairs are built without a self-join.
    """
    prediction = struct(
        "model_version",
        "probability",
        is_active().alias("active"),
        (is_active() == (col("label") == 1)).alias("right"),
    )
    remaining_predictions = F.slice("verdicts", col("place") + 2, size("verdicts"))
    a, b = col("a"), col("b")
    return (
        filter_valid_scores(scores)
        .groupBy("model_version", "room", "time")
        .agg(F.max("probability").alias("probability"), F.max("label").alias("label"))
        .groupBy("room", "time")
        .agg(sort_array(collect_list(prediction)).alias("verdicts"))
        .select("verdicts", posexplode("verdicts").alias("place", "a"))
        .select(a, explode(remaining_predictions).alias("b"))
        .groupBy(
            a["model_version"].alias("version_a"), b["model_version"].alias("version_b")
        )
        .agg(
            count("*").alias("shared"),
            count_if(a["active"] != b["active"]).alias("disagreements"),
            count_if(a["right"] & ~b["right"]).alias("only_a_right"),
            count_if(b["right"] & ~a["right"]).alias("only_b_right"),
            avg(F.abs(a["probability"] - b["probability"])).alias("mean_gap"),
        )
    )


def estimate_monthly_auc(
    scores: DataFrame, num_quantiles: int = QUANTILES_PER_CLASS
) -> DataFrame:
    """Estimate ROC AUC per version and month, plus a rollup per version (null month), in one pass.

    Each class is summarized by ``num_quantiles`` evenly spaced quantiles, and AUC is computed from
    the two sets. Unlike equal-width binning, this bounds the error at about ``1.5 / num_quantiles``
    regardless of how the probabilities are distributed.
    """
    keys = ["model_version", "month_start"]
    quantile_levels = expr(
        f"array({', '.join(f'{(n + 0.5) / num_quantiles}D' for n in range(num_quantiles))})"
    )
    class_quantiles = (
        filter_valid_scores(scores)
        .withColumn("month_start", utc_month("time"))
        .groupingSets([[*keys, "label"], ["model_version", "label"]], *keys, "label")
        .agg(
            count("*").alias("rows"),
            percentile_approx("probability", quantile_levels, 4 * num_quantiles).alias(
                "quantiles"
            ),
        )
    )
    class_labels = {"positives": 1, "negatives": 0}
    descending_window = Window.partitionBy(*keys).orderBy(desc("probability"))
    return (
        class_quantiles.repartition(*keys)
        .select(*keys, "label", "rows", explode("quantiles").alias("probability"))
        .groupBy(*keys, "probability")
        .agg(
            *_class_counts(),
            *[
                F.max(when(col("label") == label, col("rows"))).alias(f"all_{name}")
                for name, label in class_labels.items()
            ],
        )
        .withColumn("running_positives", F.sum("positives").over(descending_window))
        .groupBy(*keys)
        .agg(
            *[zeroifnull(F.max(f"all_{name}")).alias(name) for name in class_labels],
            _auc_expr().alias("auc_estimate"),
        )
    )
