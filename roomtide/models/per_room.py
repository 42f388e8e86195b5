"""One logistic regression per room, all fitted together.

Fitting each room in a single task would make the largest room a straggler. Instead, each Newton
step is a grouped aggregation over all rows, and only each room's 5x5 linear system is solved in
Python. The models are stored as a table with one row per room, joined to the data for scoring.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    exists,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    pandas_udf,
    stddev_pop,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from roomtide.functions.numbers import clip, signed_log
from roomtide.operators.skew import skew_aware_join
from roomtide.schema import FEATURES
from roomtide.sources.storage import TempTables

MIN_ROWS_PER_LABEL = 5
# A room's fit has converged once no weight changes by more than this in one step.
TOLERANCE = 1e-4
# L2 regularization strength, relative to the summed log loss. Stabilizes rooms with few rows.
RIDGE = 2.0
# Sensor spikes are clipped to this many standard deviations from the room's mean.
CLIP_LIMIT = 4.0
NUM_COEFFICIENTS = 1 + len(FEATURES)


def fit_room_models(
    rows: DataFrame, min_rows_per_label: int = MIN_ROWS_PER_LABEL
) -> DataFrame:
    """Return each room's fitted model and ``room_train_rows``.

    ``weights`` is null for rooms with fewer than ``min_rows_per_label`` rows of either label.
    """
    positives = count_if(col("label") == 1)
    has_enough_rows = least(positives, count("*") - positives) >= min_rows_per_label
    log_odds = log(try_divide(positives, count("*") - positives))
    initial_weights = array(log_odds, *[lit(0.0)] * len(FEATURES))
    models = rows.groupBy("room").agg(
        count("*").alias("room_train_rows"),
        array(*[avg(signed_log(name)) for name in FEATURES]).alias("means"),
        array(*[stddev_pop(signed_log(name)) for name in FEATURES]).alias("deviations"),
        when(has_enough_rows, initial_weights).alias("weights"),
        when(has_enough_rows, array_repeat(lit(math.inf), NUM_COEFFICIENTS)).alias(
            "step"
        ),
        lit(math.inf).alias("least_loss"),
    )
    not_converged = exists("step", lambda step: F.abs(step) > TOLERANCE)
    temp_tables = TempTables(rows.sparkSession, "room-models")
    models = temp_tables.add(models)
    while not models.where(not_converged).isEmpty():
        models_with_steps = models.join(
            _compute_newton_steps(rows, models.where(not_converged)), "room", "left"
        )
        models = temp_tables.replace(
            _apply_newton_steps(models_with_steps).select(models.columns)
        )
    return models.drop("step", "least_loss")


def _apply_newton_steps(models_with_steps: DataFrame) -> DataFrame:
    """Apply each room's Newton step, or backtrack by half the last step if the loss increased."""
    weights, step, newton_step = map(col, ("weights", "step", "newton_step"))
    half_step = transform(step, lambda delta: delta / 2)

    def select_update(
        on_step: Column, on_backtrack: Column, unchanged: Column
    ) -> Column:
        loss_increased = col("loss") > col("least_loss")
        return (
            when(loss_increased, on_backtrack)
            .when(~loss_increased, on_step)
            .otherwise(unchanged)
        )

    updated_weights = zip_with(
        weights, newton_step, lambda weight, delta: weight + delta
    )
    backtracked_weights = zip_with(
        weights, half_step, lambda weight, delta: weight - delta
    )
    return models_with_steps.withColumns(
        {
            "weights": select_update(updated_weights, backtracked_weights, weights),
            "step": select_update(newton_step, half_step, step),
            "least_loss": least("loss", "least_loss"),
        }
    )


def score_by_room(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``room_train_rows`` and ``probability``, which is null for a room without a model."""
    train_rows = zeroifnull("room_train_rows").alias("room_train_rows")
    scored = _with_predictions(rows.join(models, "room", "left"))
    return scored.select(*rows.columns, train_rows, "probability")


def _with_predictions(rows_with_models: DataFrame) -> DataFrame:
    """Add ``x0`` (intercept), scaled features ``x1`` to ``x4``, ``margin`` and ``probability``."""
    inputs = {"x0": lit(1.0)}
    for i, name in enumerate(FEATURES):
        z = try_divide(signed_log(name) - col("means")[i], col("deviations")[i])
        inputs[f"x{i + 1}"] = clip(zeroifnull(z), -CLIP_LIMIT, CLIP_LIMIT)
    margin = sum(col(name) * col("weights")[i] for i, name in enumerate(inputs))
    with_margin = rows_with_models.withColumns(inputs).withColumn("margin", margin)
    return with_margin.withColumn("probability", 1 / (1 + exp(-col("margin"))))


def _compute_newton_steps(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's L2-regularized log ``loss`` and its next ``newton_step``."""

    @pandas_udf("array<double>")
    def solve(
        weights: pd.Series, gradient_sums: pd.Series, hessian_sums: pd.Series
    ) -> pd.Series:
        penalty = RIDGE * (np.arange(NUM_COEFFICIENTS) > 0)
        row_idx, col_idx = np.triu_indices(NUM_COEFFICIENTS)
        hessian = np.empty((len(weights), NUM_COEFFICIENTS, NUM_COEFFICIENTS))
        hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = np.stack(
            hessian_sums
        )
        gradient = np.stack(gradient_sums) - penalty * np.stack(weights)
        steps = np.linalg.solve(hessian + np.diag(penalty), gradient[..., None])
        return pd.Series(list(steps[..., 0]))

    inputs = [col(f"x{i}") for i in range(NUM_COEFFICIENTS)]
    probability = col("probability")
    residual = col("label") - probability
    variance = probability * (1 - probability)
    gradient_sums = array(*[F.sum(x * residual) for x in inputs])
    products = [x * y for x, y in combinations_with_replacement(inputs, 2)]
    hessian_sums = array(*[F.sum(product * variance) for product in products])
    weights = array(*[F.max(col("weights")[i]) for i in range(NUM_COEFFICIENTS)])
    neg_margin = col("margin") * (1 - 2 * col("label"))
    log_loss = F.sum(greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin))))
    loss = log_loss + RIDGE / 2 * sum(
        weights[i] ** 2 for i in range(1, NUM_COEFFICIENTS)
    )
    return (
        _with_predictions(skew_aware_join(rows, models, ["room"]))
        .groupBy("room")
        .agg(
            loss.alias("loss"),
            solve(weights, gradient_sums, hessian_sums).alias("newton_step"),
        )
    )
