"""Ingest raw sensor files into the long-format table and build the labelled table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.functions.occupancy import is_binary, occupancy_label
from roomtide.operators import profiling
from roomtide.operators.alignment import align_exact, stack_by_sensor
from roomtide.operators.labels import label_rows
from roomtide.operators.lines import validate_sensor_lines
from roomtide.schema import ROOM_TIME_KEY, READING_COLUMNS, SENSOR_COLUMNS
from roomtide.sources.sensor_files import SensorFolder
from roomtide.sources.storage import save_table, observe_counts, write_report

PREVIEW_ROWS = 10


def ingest_files(
    spark: SparkSession, files: SensorFolder, table_path: str, show: bool = False
) -> DataFrame:
    """Load sensor files into the long-format table, overwriting it, and return the table."""
    readings = save_table(files.read(spark).select(*READING_COLUMNS), table_path)
    if show:
        readings.printSchema()
        readings.show(PREVIEW_ROWS, truncate=False)
    return readings


def write_sensor_tables(readings: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write a ``sensor=<name>`` partition for each of the five sensors in a single pass.

    Returns one DataFrame per sensor, containing its sensor-specific value column, room and time.
    """
    saved_df = save_table(stack_by_sensor(readings), path, partition_by="sensor")
    return {
        sensor: saved_df.filter(col("sensor") == sensor).select(column, *ROOM_TIME_KEY)
        for sensor, column in SENSOR_COLUMNS.items()
    }


def build_labelled(spark: SparkSession, files: SensorFolder, out_dir: str) -> DataFrame:
    """Write the ``readings`` and ``labelled`` tables, and return ``labelled``.

    ``labelling.json`` reports counts of missing values per aligned column and of non-binary labels.
    """
    aligned_df = align_exact(ingest_files(spark, files, f"{out_dir}/readings"))
    missing_checks = {
        f"missing_{name}": check
        for name, check in profiling.missing_value_conditions(aligned_df).items()
    }
    observed_df, observation = observe_counts(
        aligned_df, other_labels=~is_binary(occupancy_label()), **missing_checks
    )
    labelled_df = save_table(label_rows(observed_df), f"{out_dir}/labelled")
    write_report(spark, f"{out_dir}/labelling.json", observation.get)
    return labelled_df


def profile_files(spark: SparkSession, files: SensorFolder, out_dir: str) -> DataFrame:
    """Profile each measurement, overall and by label, then write and return the ``profile`` table.

    Also writes ``readings``, ``aligned``, an ``overview`` of the input, and ``motion_values``,
    the frequency distribution of raw motion values in the aligned rows.
    """
    readings = ingest_files(spark, files, f"{out_dir}/readings")
    aligned_df = save_table(align_exact(readings), f"{out_dir}/aligned")
    save_table(profiling.readings_overview(readings), f"{out_dir}/overview")
    save_table(
        profiling.compute_value_distribution(aligned_df, "pir_value"),
        f"{out_dir}/motion_values",
    )
    labelled_df = aligned_df.withColumn("label", occupancy_label())
    return save_table(profiling.profile_by_label(labelled_df), f"{out_dir}/profile")


def load_checked_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write valid lines to ``readings`` and invalid lines to ``quarantine``, and return the latter.

    ``lines.json`` counts every input line as skipped, loaded or quarantined.
    """
    status = col("verdict")
    outcome_filters = {
        "skipped": status == "blank",
        "loaded": status == "good",
        "quarantined": ~status.isin("blank", "good"),
    }
    validated_df = validate_sensor_lines(lines)
    observed_df, observation = observe_counts(validated_df, **outcome_filters)
    save_table(
        observed_df.filter(outcome_filters["loaded"]).select(*READING_COLUMNS),
        f"{out_dir}/readings",
    )
    invalid_df = validated_df.filter(outcome_filters["quarantined"]).select(
        *lines.columns, status.alias("reason")
    )
    quarantine_df = save_table(invalid_df, f"{out_dir}/quarantine")
    write_report(lines.sparkSession, f"{out_dir}/lines.json", observation.get)
    return quarantine_df
