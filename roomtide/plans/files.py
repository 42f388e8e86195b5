"""Jobs that ingest sensor file deliveries and maintain the readings archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs import archive, ingest, retention
from roomtide.operators.lines import audit_files
from roomtide.plans.inputs import unpack_delivery
from roomtide.sources.storage import new_temp_path
from roomtide.sources.tables import read_table

# Retention cutoff years, applied in order. Expiry is idempotent, so the repeated year is a no-op.
EXPIRY_YEARS = (2023, 2024, 2024)


def ingest_sensor_files(
    spark: SparkSession, data_dir: str, out_dir: str = "", show: bool = False
) -> DataFrame:
    """Load the delivered files into a long-format table, parsing room and sensor from each path."""
    out_dir = out_dir or new_temp_path(spark, "ingest")
    return ingest.ingest_files(
        spark, unpack_delivery(spark, data_dir), f"{out_dir}/readings", show
    )


def build_labelled_table(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Build the training table (four features, time, room and label) from the delivered files."""
    out_dir = out_dir or new_temp_path(spark, "labelled")
    return ingest.build_labelled(spark, unpack_delivery(spark, data_dir), out_dir)


def profile_sensor_files(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Align the delivered readings and profile each measurement, overall and per label."""
    out_dir = out_dir or new_temp_path(spark, "profile")
    return ingest.profile_files(spark, unpack_delivery(spark, data_dir), out_dir)


def audit_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on each delivered file before ingestion."""
    return audit_files(read_table(spark, data_dir, "sensor_lines"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Load valid lines and return the invalid ones with their source and rejection reason."""
    out_dir = out_dir or new_temp_path(spark, "checked-lines")
    return ingest.load_checked_lines(
        read_table(spark, data_dir, "sensor_lines"), out_dir
    )


def merge_file_delivery(
    spark: SparkSession, data_dir: str, out_dir: str = "", period_days: int = 1
) -> DataFrame:
    """Write the readings archive, upsert the delivery and return each row with its change type."""
    out_dir = out_dir or new_temp_path(spark, "merge")
    reading_archive = archive.ReadingArchive(spark, f"{out_dir}/archive", period_days)
    reading_archive.store(read_table(spark, data_dir, "sensor_readings"))
    return reading_archive.merge(
        read_table(spark, data_dir, "sensor_lines"), delivery="sensor_lines"
    )


def refresh_aligned_table(
    spark: SparkSession, data_dir: str, out_dir: str = "", period_days: int = 1
) -> DataFrame:
    """Write the aligned table and incrementally refresh the rows affected by the delivery."""
    out_dir = out_dir or new_temp_path(spark, "refresh")
    readings = read_table(spark, data_dir, "sensor_readings")
    aligned_table = archive.AlignedTable(spark, f"{out_dir}/aligned", period_days)
    aligned_table.store(readings)
    return aligned_table.refresh(
        readings, read_table(spark, data_dir, "sensor_lines"), "sensor_lines"
    )


def compact_reading_archive(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Drop exact duplicates, partition the archive by sensor and day, and count rows per partition."""
    out_dir = out_dir or new_temp_path(spark, "compact")
    return archive.compact(
        read_table(spark, data_dir, "sensor_readings"), f"{out_dir}/readings"
    )


def expire_old_readings(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Replace pre-2024 readings with hourly rollups and return hourly statistics for both tiers."""
    out_dir = out_dir or new_temp_path(spark, "tiers")
    tiered_archive = retention.TieredArchive(
        spark, f"{out_dir}/raw", f"{out_dir}/summary"
    )
    tiered_archive.store(read_table(spark, data_dir, "sensor_readings"))
    for year in EXPIRY_YEARS:
        tiered_archive.expire(datetime(year, 1, 1, tzinfo=UTC))
    return tiered_archive.hours()
