"""Cross-validation of the occupancy model on held-out days and rooms."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    create_map,
    desc_nulls_last,
    explode,
    inline,
    lit,
    log,
    pmod,
    rank,
    struct,
    when,
    zeroifnull,
)

from roomtide.functions.clock import DAY, period_index
from roomtide.models.occupancy import Boosting, OccupancyModel
from roomtide.operators.evaluation import compute_auc
from roomtide.operators.slices import add_row_index
from roomtide.session import run_concurrently

NUM_FOLDS = 3
HYPERPARAMETER_COLUMNS = ("max_depth", "rounds")


def assign_folds_by_day(rows: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Assign whole UTC days to folds round-robin, to avoid leakage between adjacent readings."""
    return rows.withColumn(
        "fold", pmod(period_index("time", DAY), lit(folds)).cast("int")
    )


def assign_folds_by_room(rows: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Assign whole rooms to folds round-robin, ordered by room name."""
    rooms = add_row_index(rows.select("room").distinct(), "room_no", "room")
    return rows.join(rooms, "room").select(
        *rows.columns, (col("room_no") % folds).alias("fold")
    )


def _fit_excluding_fold(
    rows: DataFrame, fold: int, boosting: Boosting
) -> OccupancyModel:
    return OccupancyModel.fit(rows.filter(col("fold") != fold), boosting)


def out_of_fold_scores(
    rows: DataFrame, boosting: Boosting, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add each row's ``probability`` from a model fitted on the other folds only."""
    fit_tasks = [
        partial(_fit_excluding_fold, rows, fold, boosting) for fold in range(folds)
    ]
    scored = [
        model.score(rows.filter(col("fold") == fold)).drop("known_room")
        for fold, model in enumerate(run_concurrently(rows.sparkSession, fit_tasks))
    ]
    return reduce(DataFrame.unionByName, scored)


def grid_scores(
    rows: DataFrame,
    depths: Sequence[int],
    rounds: Sequence[int],
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Compute out-of-fold scores for each depth and tree count. Unseen rooms get a null score.

    Only the largest ensemble is fitted per depth and fold; smaller ones reuse its first n trees.
    """
    boosting = Boosting(rounds=max(rounds))
    fit_tasks = [
        partial(
            OccupancyModel.fit_depths,
            rows.filter(col("fold") != fold),
            depths,
            boosting,
        )
        for fold in range(folds)
    ]
    scores_by_rounds = create_map(
        *[arg for n in rounds for arg in (lit(n), f"probability_{n}")]
    )
    scored = [
        model.score_in_stages(rows.filter(col("fold") == fold), rounds).select(
            lit(depth).alias("max_depth"),
            *("fold", "room", "time", "label"),
            explode(scores_by_rounds).alias("rounds", "probability"),
        )
        for fold, models in enumerate(run_concurrently(rows.sparkSession, fit_tasks))
        for depth, model in zip(depths, models)
    ]
    return reduce(DataFrame.unionByName, scored)


def grid_summary(
    rows: DataFrame,
    scores: DataFrame,
    depths: Sequence[int],
    rounds: Sequence[int],
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Summarize ``grid_scores`` per hyperparameter combination and fold.

    ``chosen`` marks the best mean AUC. Ties are broken by lower depth, then by fewer trees.
    """

    def compute_train_stats(fold: int) -> Column:
        label = when(col("fold") != fold, col("label"))
        return struct(
            lit(fold).alias("fold"),
            F.count(label).alias("train_rows"),
            (F.min(label) < F.max(label)).alias("has_both_labels"),
        )

    grid = (
        rows.agg(array(*map(compute_train_stats, range(folds))).alias("folds"))
        .select(inline("folds"))
        .withColumn("max_depth", explode(lit(list(depths))))
        .withColumn("rounds", explode(lit(list(rounds))))
    )
    keys = [*HYPERPARAMETER_COLUMNS, "fold"]
    rank_window = Window.orderBy(desc_nulls_last("mean_auc"), *HYPERPARAMETER_COLUMNS)
    return (
        grid.join(compute_auc(scores, keys), keys, "left")
        .select(
            *keys,
            "train_rows",
            zeroifnull(col("positives") + col("negatives")).alias("test_rows"),
            when(col("has_both_labels"), col("auc")).alias("auc"),
        )
        .withColumn(
            "mean_auc", avg("auc").over(Window.partitionBy(*HYPERPARAMETER_COLUMNS))
        )
        .withColumn("chosen", rank().over(rank_window) == 1)
        .drop("mean_auc")
    )


def staged_log_loss(staged_scores: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
    """Compute the mean log loss per ``split`` and tree count from staged scores."""

    def mean_loss(count: int) -> Column:
        probability = col(f"probability_{count}")
        true_class_prob = when(col("label") == 1, probability).otherwise(
            1 - probability
        )
        return struct(
            lit(count).alias("trees"), avg(-log(true_class_prob)).alias("log_loss")
        )

    losses = staged_scores.groupBy("split").agg(
        array(*map(mean_loss, tree_counts)).alias("losses")
    )
    return losses.select("split", inline("losses"))
