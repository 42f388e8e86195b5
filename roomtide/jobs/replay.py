"""Publish tables to topics and reconcile the output topics."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from roomtide.functions.text import decode_utf8
from roomtide.operators.messages import encode_messages
from roomtide.schema import (
    ACTIVITY_TOPIC,
    INPUT_TOPIC,
    NO_ACTIVITY_TOPIC,
    OUTPUT_TOPICS,
)
from roomtide.sources.csv_export import read_csv
from roomtide.sources.storage import save_table, observe_counts, write_report
from roomtide.sources.topics import Topics

# The only valid payload for each output topic.
TOPIC_PAYLOADS = {ACTIVITY_TOPIC: "1.0", NO_ACTIVITY_TOPIC: "0.0"}


class ReconciliationError(RuntimeError):
    """Raised when rows are lost, duplicated or modified in the pipeline."""


def replay_csv(
    spark: SparkSession,
    csv_path: str,
    schema: str,
    topics: Topics,
    out_dir: str,
    topic: str = INPUT_TOPIC,
    excluded: Sequence[str] = (),
    separator: str = ",",
    batch_key: str | None = None,
) -> None:
    """Publish each row of an exported CSV to ``topic`` as one delimited message.

    Rows that cannot be serialized without quoting are written to ``unsent`` and counted in
    ``replay.json``. A rerun publishes duplicates unless it reuses the same ``batch_key``.
    """
    encoded_df = encode_messages(read_csv(spark, csv_path, schema), excluded, separator)
    is_sendable = col("value").isNotNull()
    observed_df, observation = observe_counts(
        encoded_df.select("value"), sent=is_sendable, unsent=~is_sendable
    )
    messages = observed_df.filter(is_sendable).withColumn("topic", lit(topic))
    topics.publish(messages, batch_key or f"replay-{uuid.uuid4().hex}")
    # Unsent rows are rare, so avoid parsing the CSV a second time when there are none.
    unsent_df = (
        encoded_df.filter(~is_sendable)
        if observation.get["unsent"]
        else encoded_df.limit(0)
    )
    save_table(unsent_df.drop("value"), f"{out_dir}/unsent")
    write_report(spark, f"{out_dir}/replay.json", observation.get)


def reconcile_topics(
    routed_df: DataFrame, topics: Topics, table_path: str
) -> DataFrame:
    """Reconcile both output topics against ``routed_df``, where a null ``topic`` means "not sent".

    Writes and returns one audit row per topic. Raises on a message count or payload mismatch.
    """
    expected_df = routed_df.select("topic", lit(False).alias("found"))
    actual_df = topics.read(routed_df.sparkSession, *OUTPUT_TOPICS).select(
        "topic", lit(True).alias("found"), decode_utf8("value").alias("text")
    )

    def build_topic_metrics(topic: str, expected_payload: str) -> Column:
        in_topic = col("topic") == topic
        is_actual = col("found")
        message_count = count_if(in_topic & is_actual)
        return struct(
            lit(topic).alias("topic"),
            message_count.alias("messages"),
            count_if(in_topic & ~is_actual).alias("expected"),
            count_if(
                in_topic & is_actual & ~col("text").eqNullSafe(expected_payload)
            ).alias("wrong_values"),
            try_divide(message_count, count_if(is_actual)).alias("share"),
            count_if(col("topic").isNull()).alias("unrouted"),
        )

    metrics = array(
        *[
            build_topic_metrics(topic, payload)
            for topic, payload in TOPIC_PAYLOADS.items()
        ]
    )
    combined_df = expected_df.unionByName(actual_df, allowMissingColumns=True)
    audit_df = save_table(
        combined_df.agg(metrics.alias("topics")).select(inline("topics")), table_path
    )
    mismatches_df = audit_df.filter(
        (col("messages") != col("expected")) | (col("wrong_values") > 0)
    )
    if mismatched_topics := mismatches_df.collect():
        raise ReconciliationError(
            f"topics do not match what was routed: {mismatched_topics}"
        )
    return audit_df
