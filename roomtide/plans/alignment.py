"""Jobs that time-align archived readings across sensors."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roomtide.jobs.ingest import write_sensor_tables
from roomtide.operators import alignment
from roomtide.schema import WIDE_COLUMNS
from roomtide.sources.storage import new_temp_path
from roomtide.sources.tables import read_table


def split_by_sensor(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Write the archived readings to five per-sensor tables and return their union."""
    out_dir = out_dir or new_temp_path(spark, "by-sensor")
    readings_df = read_table(spark, data_dir, "sensor_readings")
    sensor_tables = write_sensor_tables(readings_df, f"{out_dir}/readings")
    sensor_dfs = [
        df.withColumn("sensor", lit(sensor)) for sensor, df in sensor_tables.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sensor_dfs
    )
    return union_df.select("sensor", *WIDE_COLUMNS)


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five sensors on room and exact second, with one wide row per reading combination."""
    return alignment.align_exact(read_table(spark, data_dir, "sensor_readings"))


def align_sensors_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each motion reading to the other sensors with a ten-second lookback."""
    return alignment.align_as_of(read_table(spark, data_dir, "sensor_readings"))


def align_sensors_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings to one wide row per room and minute, regardless of sampling rate."""
    return alignment.align_by_minute(read_table(spark, data_dir, "sensor_readings"))


def resample_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to ten-second intervals, forward-filling gaps of under a minute."""
    return alignment.resample_forward_fill(
        read_table(spark, data_dir, "sensor_readings")
    )


def alignment_loss_by_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the motion readings dropped by exact alignment, by room and missing sensor."""
    return alignment.compute_alignment_loss(
        read_table(spark, data_dir, "sensor_readings")
    )


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each climate sensor's daily clock offset from the motion sensor, in seconds."""
    return alignment.compute_clock_offsets(
        read_table(spark, data_dir, "sensor_readings")
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows at each pipeline stage, from the long-format table to valid training rows."""
    return alignment.stage_row_counts(read_table(spark, data_dir, "sensor_readings"))
