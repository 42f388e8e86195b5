"""SparkSession setup for the CLI, plus partitioning, caching, config and concurrency helpers."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings only improve output readability and performance; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so a time filter can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 6
MIN_ROWS_PER_TASK = 12_000
MAX_ROWS_PER_TASK = 1_000_000


def get_session(app_name: str = "roomtide") -> SparkSession:
    """Return a session with ``SETTINGS``. Master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to saturate the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count: one per core, subject to the minimum and maximum rows per task."""
    cores = spark.sparkContext.defaultParallelism
    target_tasks = min(cores, math.ceil(row_count / MIN_ROWS_PER_TASK))
    return max(1, target_tasks, math.ceil(row_count / MAX_ROWS_PER_TASK))


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate a partition count that uses all cores and caps the rows a task sorts or groups.

    Adaptive query execution sizes tasks by compressed bytes. Readings compress so well that one
    task would get millions of rows, so size by row count instead.
    """
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism, estimate_task_count(spark, rows.count())
    )


def repartition_evenly(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition evenly so that straggler tasks do not delay each pass of an iterative fit."""
    return rows.repartition(estimate_task_count(rows.sparkSession, row_count))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


@contextmanager
def in_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily target ``count`` partitions for file scans and shuffles."""
    with (
        configured(spark, "spark.sql.files.minPartitionNum", count),
        configured(spark, "spark.sql.shuffle.partitions", count),
        configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Fitting a model runs many short jobs in sequence and leaves most cores idle between them, so
    concurrent actions improve cluster utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
