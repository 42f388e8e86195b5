"""Read and write CSV with a header, using options that give a lossless round trip."""

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.clock import ISO_UTC
from roomtide.sources.storage import check_safe_to_overwrite

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000
# By default Spark also reads a quoted empty field as null. Setting nullValue to an unused sentinel
# means that only unquoted empty fields are read as null.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Export ``rows``, overwriting prior output. Null is an empty field; an empty string is ``""``.

    ``single_file`` sends every row through one task and is meant for small exports only.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    writer = (rows.repartition(1) if single_file else rows).write.mode("overwrite")
    writer = writer.option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    writer.options(**_CSV_OPTIONS, **ISO_UTC).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export, failing fast if the header or a field does not match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        timeZone="UTC",
        nullValue=_UNUSED_NULL_MARKER,
        positiveInf="Infinity",
        negativeInf="-Infinity",
    )
    return reader.csv(path)
