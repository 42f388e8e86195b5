"""Readers for the six standard Parquet tables in a data folder, with explicit schemas."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from roomtide import schema

Reader = DataFrameReader | DataStreamReader

TABLE_SCHEMAS = {
    "sensor_lines": schema.LINES_SCHEMA,
    "sensor_readings": schema.READINGS_SCHEMA,
    "room_snapshots": schema.WIDE_SCHEMA,
    "office_messages": schema.MESSAGES_SCHEMA,
    "score_log": schema.SCORES_SCHEMA,
    "rooms": schema.ROOMS_SCHEMA,
}

# Maximum number of files per cluster core in one micro-batch.
FILES_PER_CORE = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream. New files are picked up in later micro-batches."""
    files_per_batch = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    # A file stream accepts a single file only if the path is a glob, hence the braces.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return file_stream(spark, TABLE_SCHEMAS[name], files_per_batch).parquet(pattern)


def file_stream(
    spark: SparkSession, row_schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week old."""
    reader = spark.readStream.schema(row_schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def create_literal_df(
    spark: SparkSession, rows: list[tuple], row_schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this needs no Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    return spark.tvf.inline(structs.cast(ArrayType(StructType.fromDDL(row_schema))))
