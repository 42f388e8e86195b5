"""Parquet tables that a stream appends to, one folder per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roomtide.sources.storage import list_names, make_folder


@dataclass(frozen=True)
class BatchTable:
    """An idempotent Parquet sink: a replayed batch overwrites its own folder."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_key: str) -> DataFrame:
        """Select the table's columns from ``df``, write them as one batch and read it back."""
        folder = f"{self.path}/batch={batch_key}"
        df.select(*StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        ).parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        make_folder(self.spark, self.path)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(self.path)

    def batch_count(self) -> int:
        return sum(
            name.startswith("batch=") for name in list_names(self.spark, self.path)
        )
