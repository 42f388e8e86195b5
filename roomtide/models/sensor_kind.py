"""Sensor type classification from an hour of readings, used to detect misnamed files."""

from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    get,
    lit,
    median,
    rint,
    try_divide,
    zeroifnull,
)

from roomtide.functions.clock import HOUR, period_start, seconds_between
from roomtide.functions.numbers import signed_log
from roomtide.models.validation import NUM_FOLDS
from roomtide.operators.readings import deduplicate_readings
from roomtide.schema import SEED, SENSORS, SERIES
from roomtide.session import run_concurrently, estimate_task_count

# Require several examples per leaf to avoid overfitting to a few mislabelled series.
FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 6,
    "maxBins": 64,
    "minInstancesPerNode": 5,
    "seed": SEED,
}

_EXAMPLE_KEY = (*SERIES, "hour_start")


def build_hourly_examples(readings: DataFrame) -> DataFrame:
    """Compute timing and value features (``traits``) per series and hour (at most 3600 readings)."""
    value = col("value")
    log_value = signed_log("value")
    count = F.count("*")
    features = array(
        F.min(log_value),
        median(log_value),
        F.max(log_value),
        F.max(log_value) - F.min(log_value),
        count_if(value == 0) / count,
        count_if(value == rint(value)) / count,
        zeroifnull(
            try_divide(seconds_between(F.min("time"), F.max("time")), count - 1)
        ),
    )
    hour_start = period_start("time", HOUR).alias("hour_start")
    hourly_groups = deduplicate_readings(readings, SENSORS).groupBy(*SERIES, hour_start)
    return hourly_groups.agg(count.alias("readings"), features.alias("traits"))


def predict_out_of_fold(examples: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Replace ``traits`` with ``predicted_sensor`` from a random forest fitted on the other folds."""
    fold_tasks = [partial(_predict_fold, examples, fold) for fold in range(folds)]
    return reduce(
        DataFrame.unionByName, run_concurrently(examples.sparkSession, fold_tasks)
    )


def _predict_fold(examples: DataFrame, fold: int) -> DataFrame:
    sensor_types = lit(list(SENSORS))
    rows = examples.withColumn("features", array_to_vector(col("traits")))
    test_df = rows.filter(col("fold") == fold)
    train_df = rows.filter(col("fold") != fold)
    predicted = lit(None).cast("string")
    if count := train_df.count():
        # A deterministic row order makes the forest independent of the input partitioning.
        partitioned = train_df.repartition(
            estimate_task_count(examples.sparkSession, count), *_EXAMPLE_KEY
        )
        label = array_position(sensor_types, col("sensor")) - 1
        train_df = partitioned.sortWithinPartitions(*_EXAMPLE_KEY).withColumn(
            "label", label
        )
        forest = RandomForestClassifier(**FOREST_PARAMS).fit(train_df)
        test_df = forest.transform(test_df)
        predicted = get(sensor_types, col("prediction").cast("int"))
    return test_df.select(
        *examples.drop("traits").columns, predicted.alias("predicted_sensor")
    )
