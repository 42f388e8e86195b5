"""Run checkpointed streaming queries that can be stopped and restarted at any point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtide.sources.storage import read_record


@dataclass(frozen=True)
class Progress:
    """Starts a streaming query with a checkpoint location and trigger.

    With an ``interval``, such as ``"10 seconds"``, the query runs until it is stopped. Without
    one it processes all available data and terminates, which suits a scheduled job.
    """

    checkpoint_dir: str
    interval: str | None = None

    def append_to(self, stream: DataFrame, table_path: str) -> StreamingQuery:
        """Append to a Parquet table through Spark's file sink, which commits each batch once."""
        return self._start(
            stream.writeStream.format("parquet").option("path", table_path)
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_key)`` for each micro-batch.

        The key is stable when a batch is replayed after a restart, and unique across streams, even
        those that write to the same output.
        """

        @cache
        def get_query_id() -> str:
            return read_record(stream.sparkSession, f"{self.checkpoint_dir}/metadata")[
                "id"
            ]

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{get_query_id()}-{batch_id:08d}")

        return self._start(
            stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger_options)
            .start()
        )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()
