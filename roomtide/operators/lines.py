"""Validate raw lines from sensor files, given as rows of file_path, line_no and line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    last,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from roomtide.functions import text
from roomtide.functions.numbers import is_finite
from roomtide.schema import SENSORS, SERIES

LINES_PER_BUCKET = 100_000


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's ``time`` and ``value`` and add a ``verdict``: good, blank or an error code."""
    validation_status = (
        when(text.is_blank("line"), "blank")
        .when(size("fields") != 2, "field_count")
        .when(col("time").isNull(), "bad_time")
        .when(text.field("fields", 1) == "", "missing_value")
        .when(~is_finite("value"), "bad_value")
        .otherwise("good")
    )
    parsed_fields = text.evaluate_once(
        time=text.parse_epoch(text.field("fields", 0)),
        value=text.parse_number(text.field("fields", 1)),
    )
    return (
        lines.withColumn("fields", text.split_fields("line", 2))
        .select("*", parsed_fields)
        .withColumn("verdict", validation_status)
        .drop("fields")
    )


def validate_sensor_lines(lines: DataFrame) -> DataFrame:
    """Run ``validate_lines`` on sensor files only, adding ``room`` and ``sensor`` from the path."""
    return validate_lines(lines.filter(text.is_sensor_file("file_path"))).withColumns(
        {
            "room": text.room_from_path("file_path"),
            "sensor": text.sensor_of_file("file_path"),
        }
    )


def get_latest_delivered_readings(lines: DataFrame) -> DataFrame:
    """Deduplicate by room, sensor and time, keeping the last valid line of the latest delivery."""
    valid_lines = validate_sensor_lines(lines).filter(col("verdict") == "good")
    latest_value = max_by("value", struct("file_path", "line_no"))
    return valid_lines.groupBy(*SERIES, "time").agg(latest_value.alias("value"))


def audit_files(lines: DataFrame, lines_per_slice: int = LINES_PER_BUCKET) -> DataFrame:
    """Report each file's load status, line counts, time range and backward timestamp jumps."""
    is_valid = col("verdict") == "good"
    count_cols = ("line_count", "blank_lines", "good_lines")

    def previous_non_null(
        column: str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    bucket_stats = (
        validate_lines(lines)
        .select(
            "file_path",
            "line_no",
            floor(col("line_no") / lines_per_slice).alias("slice_no"),
            (col("verdict") == "blank").alias("blank"),
            when(is_valid, col("time")).alias("time"),
        )
        .withColumn("good_line_no", when(col("time").isNotNull(), col("line_no")))
        .withColumn(
            "before", previous_non_null("time", ["file_path", "slice_no"], "line_no")
        )
        .groupBy("file_path", "slice_no")
        .agg(
            count("*").alias("line_count"),
            count_if("blank").alias("blank_lines"),
            count("time").alias("good_lines"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count_if(col("time") < col("before")).alias("inner_steps"),
            min_by("time", "good_line_no").alias("opening_time"),
            max_by("time", "good_line_no").alias("closing_time"),
        )
        .withColumn(
            "before", previous_non_null("closing_time", ["file_path"], "slice_no")
        )
    )
    status = (
        when(~text.is_sensor_file("file_path"), "ignored")
        .when(text.sensor_of_file("file_path").isin(*SENSORS), "known")
        .otherwise("other_sensor")
    )
    cross_bucket_jumps = count_if(col("opening_time") < col("before"))
    return bucket_stats.groupBy("file_path").agg(
        status.alias("status"),
        *[F.sum(name).alias(name) for name in count_cols],
        F.sum(col("line_count") - col("blank_lines") - col("good_lines")).alias(
            "bad_lines"
        ),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        (F.sum("inner_steps") + cross_bucket_jumps).alias("backward_steps"),
    )
