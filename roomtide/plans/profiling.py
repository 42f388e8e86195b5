"""Jobs that profile the readings archive and the wide-format snapshots."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import profiling
from roomtide.operators.labels import label_rows
from roomtide.sources.tables import read_table


def readings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's row, room and sensor counts and time range, per sensor and overall."""
    return profiling.readings_overview(read_table(spark, data_dir, "sensor_readings"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot columns with missing values, with their type, null count and null rate."""
    return profiling.null_profile(read_table(spark, data_dir, "room_snapshots"))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for each of the five measurements."""
    return profiling.summary_statistics(read_table(spark, data_dir, "room_snapshots"))


def pir_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of raw PIR motion values before labelling."""
    return profiling.compute_value_distribution(
        read_table(spark, data_dir, "room_snapshots"), "pir_value"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion per label, including labels invalid for training."""
    return profiling.class_balance(
        label_rows(read_table(spark, data_dir, "room_snapshots"))
    )


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CO2, temperature, light and humidity for each occupancy label."""
    return profiling.class_feature_means(
        label_rows(read_table(spark, data_dir, "room_snapshots"))
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail quantiles per series and per sensor."""
    return profiling.estimate_reading_quantiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def approx_distinct_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct room and (room, second) counts for each sensor, per month and overall."""
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "sensor_readings")
    )
