"""Message topics backed by a Kafka broker or by folders that emulate one.

Both backends accept rows of ``topic`` and ``value`` and return messages with ``msg_partition``,
``msg_offset``, ``msg_time`` and a binary ``value``, so a job runs unchanged on either.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    struct,
)

from roomtide.schema import MESSAGES_SCHEMA
from roomtide.sources.storage import exists, list_names, make_folder, move, write_record
from roomtide.sources.tables import Reader, file_stream

BROKER_PREFIX = "kafka://"
# Parsing a message costs far more than reading it. Small row groups split a file across tasks.
MESSAGES_PER_ROW_GROUP = 100_000


class Topics(Protocol):
    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish each row to its ``topic`` in one write. ``batch_key`` identifies the batch."""

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        """Return all messages currently in ``topics``, with a ``topic`` column."""

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the messages in ``topic`` as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    Delivery is at least once. Each message carries its batch key as a header so that consumers
    can detect a replayed batch. ``options`` are passed through to the connector, for example the
    ``kafka.security.*`` settings.
    """

    bootstrap_servers: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        header = struct(
            lit("batch").alias("key"), lit(batch_key.encode()).alias("value")
        )
        records = messages.select("topic", "value", array(header).alias("headers"))
        records.write.format(self.connector).mode("append").options(
            **self._connection()
        ).save()

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        reader = spark.read.format(self.connector).options(
            subscribe=",".join(topics), startingOffsets="earliest"
        )
        return self._messages(spark, reader)

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.readStream.format(self.connector).options(
            subscribe=topic, startingOffsets=self.starting_offsets
        )
        if self.messages_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return self._messages(spark, reader).drop("topic")

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _messages(self, spark: SparkSession, reader: Reader) -> DataFrame:
        """Load messages, splitting offset ranges over all cores even with few or skewed partitions."""
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        records = reader.options(**self._connection()).load()
        return records.select(
            col("partition").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").alias("msg_time"),
            "value",
            "topic",
        )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet folders at ``<root>/topic=<name>/batch=<key>``.

    A batch is written to a staging folder, marked as complete and then moved into its topics.
    Republishing a batch key only completes an interrupted publish, so readers and subscribers see
    each batch exactly once. A new subscriber starts at the earliest message.
    """

    root: str
    files_per_batch: int = 10_000

    def publish(self, messages: DataFrame, batch_key: str) -> None:
        """Publish a batch, preserving any existing partition, offset and arrival time."""
        metadata = {
            "msg_partition": lit(zlib.crc32(batch_key.encode()) >> 1),
            "msg_offset": monotonically_increasing_id(),
            "msg_time": current_timestamp(),
        }
        missing = {
            name: value
            for name, value in metadata.items()
            if name not in messages.columns
        }
        value = col("value").cast("binary")
        writer = messages.withColumns(missing).select(*metadata, value, "topic").write
        writer = writer.option("parquet.block.row.count.limit", MESSAGES_PER_ROW_GROUP)
        spark = messages.sparkSession
        staging_dir = f"{self.root}/_batches/{batch_key}"
        if exists(spark, f"{staging_dir}/_COMPLETE"):
            # Already staged. Run a no-op write so that upstream observations still count the rows.
            writer.save(format="noop", mode="overwrite")
        else:
            writer.parquet(staging_dir, mode="overwrite", partitionBy="topic")
            write_record(spark, f"{staging_dir}/_COMPLETE", {})
        for name in list_names(spark, staging_dir):
            if name.startswith("topic="):
                move(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{self.root}/{name}/batch={batch_key}",
                )

    def read(self, spark: SparkSession, *topics: str) -> DataFrame:
        reader = spark.read.schema(MESSAGES_SCHEMA)
        topic_dfs = [
            self._open(spark, reader, t).withColumn("topic", lit(t)) for t in topics
        ]
        return reduce(DataFrame.unionByName, topic_dfs)

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._open(
            spark, file_stream(spark, MESSAGES_SCHEMA, self.files_per_batch), topic
        )

    def _open(self, spark: SparkSession, reader: Reader, topic: str) -> DataFrame:
        folder = f"{self.root}/topic={topic}"
        make_folder(spark, folder)
        return reader.option("recursiveFileLookup", True).parquet(folder)


def open_topics(location: str, **broker_settings) -> Topics:
    """Return Kafka topics for ``kafka://host:port[,host:port...]``, otherwise folder topics."""
    if location.startswith(BROKER_PREFIX):
        return KafkaTopics(location.removeprefix(BROKER_PREFIX), **broker_settings)
    return FolderTopics(location)
