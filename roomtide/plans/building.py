"""Jobs that analyse building occupancy and indoor climate."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.operators import correlation, usage
from roomtide.sources.tables import read_table


def occupancy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize motion readings by room, with each session's duration and peak CO2."""
    return usage.sessionize_occupancy(read_table(spark, data_dir, "sensor_readings"))


def weekly_room_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room's average occupancy and climate by weekday and hour."""
    return usage.compute_weekly_profile(read_table(spark, data_dir, "sensor_readings"))


def floor_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of observed time that rooms are occupied, by floor, building and overall."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return usage.floor_utilisation(readings_df, read_table(spark, data_dir, "rooms"))


def peak_concurrent_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minute with the most concurrently occupied rooms for each building and day."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return usage.compute_peak_concurrency(
        readings_df, read_table(spark, data_dir, "rooms")
    )


def lit_empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unoccupied minutes with the lights on, per room and day."""
    return usage.lit_empty_minutes(read_table(spark, data_dir, "sensor_readings"))


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the five measurements in each room."""
    return correlation.compute_sensor_correlations(
        read_table(spark, data_dir, "room_snapshots")
    )


def co2_lag_after_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate motion with subsequent CO2 levels, by room and lag in minutes."""
    return correlation.compute_co2_lag_correlations(
        read_table(spark, data_dir, "sensor_readings")
    )


def correlated_room_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature changes between rooms to detect shared heating or ventilation."""
    changes_df = correlation.temperature_changes(
        read_table(spark, data_dir, "sensor_readings")
    )
    return correlation.compute_room_correlations(changes_df)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into zones using connected components of the temperature correlation graph."""
    changes_df = correlation.temperature_changes(
        read_table(spark, data_dir, "sensor_readings")
    )
    return correlation.climate_zones(changes_df)
