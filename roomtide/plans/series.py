"""Jobs that detect gaps, irregular sampling, stuck values and outliers in the readings archive."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import rolling, series
from roomtide.sources.tables import read_table


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three sampling intervals in each sensor's readings."""
    return series.find_sampling_gaps(read_table(spark, data_dir, "sensor_readings"))


def sampling_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed and expected sampling intervals for each series."""
    return series.sampling_cadence(read_table(spark, data_dir, "sensor_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least 24 consecutive identical values from a climate sensor."""
    return series.find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than six standard deviations from their series mean."""
    return series.outliers(read_table(spark, data_dir, "sensor_readings"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the ``rooms`` table to flag missing and unexpected series."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return series.series_coverage(readings, read_table(spark, data_dir, "rooms"))


def rolling_sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with per-series statistics over a trailing five-minute window."""
    return rolling.compute_rolling_statistics(
        read_table(spark, data_dir, "sensor_readings")
    )
