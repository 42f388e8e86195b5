"""Verify stream recovery by injecting a failure between a batch's write and its commit."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from roomtide.operators.messages import is_complete, parse_messages
from roomtide.sources.batch_table import BatchTable
from roomtide.streaming.ingest import PARSED_SCHEMA
from roomtide.streaming.runner import Progress


class PlannedStop(Exception):
    """Raised to fail a stream after a batch is written but before it is checkpointed."""


class MessageJournal:
    """Writes every parsed message exactly once, with a ``complete`` flag."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, f"{PARSED_SCHEMA}, complete BOOLEAN")

    def start(
        self, messages: DataFrame, runner: Progress, stop_after: int | None = None
    ) -> StreamingQuery:
        """Start the stream. If ``stop_after`` is set, fail once the table has that many batches."""

        def write_batch(batch_df: DataFrame, batch_key: str) -> None:
            self.table.write(batch_df, batch_key)
            if stop_after is not None and self.table.batch_count() >= stop_after:
                raise PlannedStop(batch_key)

        flagged = parse_messages(messages).withColumn("complete", is_complete())
        return runner.for_each_batch(flagged, write_batch)

    def rehearse_restart(
        self, messages: DataFrame, runner: Progress, stop_after: int
    ) -> dict:
        """Inject a failure, rerun the stream to completion, and verify a third run is a no-op."""
        stopped = False
        try:
            self.start(messages, runner, stop_after).awaitTermination()
        except StreamingQueryException as exc:
            if PlannedStop.__name__ not in str(exc):
                raise
            stopped = True
        self.start(messages, runner).awaitTermination()
        files_before = set(self.table.read().inputFiles())
        self.start(messages, runner).awaitTermination()
        if set(self.table.read().inputFiles()) != files_before:
            raise RuntimeError(f"a restart without new input changed {self.table.path}")
        return {"stopped": stopped, "batches": self.table.batch_count()}

    def partition_totals(self) -> DataFrame:
        """Summarise rows and offsets per partition. Equal counts mean there are no duplicates."""
        return (
            self.table.read()
            .groupBy("msg_partition")
            .agg(
                count("*").alias("written_rows"),
                count_distinct("msg_offset").alias("distinct_offsets"),
                count_if("complete").alias("complete_rows"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
