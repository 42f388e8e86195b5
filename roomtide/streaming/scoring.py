"""Score streaming messages and route each to the activity or no-activity topic."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.numbers import all_finite
from roomtide.models.occupancy import OccupancyModel
from roomtide.models.store import ModelStore
from roomtide.operators.messages import parse_messages, route_predictions
from roomtide.schema import FEATURES, MESSAGE_KEY_FIELDS
from roomtide.sources.batch_table import BatchTable
from roomtide.sources.storage import (
    read_record,
    observe_counts,
    write_record,
    write_report,
)
from roomtide.sources.topics import Topics
from roomtide.streaming.ingest import QUARANTINE_SCHEMA
from roomtide.streaming.runner import Progress

AUDIT_LOG_SCHEMA = (
    f"{MESSAGE_KEY_FIELDS}, room STRING, time TIMESTAMP, outcome STRING, probability DOUBLE, "
    "topic STRING, value STRING, msg_time TIMESTAMP, model_version STRING, raw_text STRING"
)
OUTCOMES = ("scored", "skipped", "unknown_room")
JSON_PAYLOAD = ("model_version", "room", "time")
JSON_PAYLOAD_SCHEMA = (
    "model_version STRING, room STRING, time TIMESTAMP, prediction DOUBLE"
)


class UnknownRoomError(RuntimeError):
    """Raised when a message refers to a room that the model was not trained on."""


def score_messages(
    messages: DataFrame, model: OccupancyModel, model_version: str | None = None
) -> DataFrame:
    """Parse and score messages, keeping every row and setting ``outcome`` to one of ``OUTCOMES``."""
    outcome = (
        when(~col("known_room"), "unknown_room")
        .when(all_finite(FEATURES), "scored")
        .otherwise("skipped")
    )
    return model.score(parse_messages(messages)).withColumns(
        {"outcome": outcome, "model_version": lit(model_version).cast("string")}
    )


class Router:
    """Writes the outputs of a scoring stream.

    Predictions are published to the two topics in a single write. Under ``out_dir``, ``ledger`` is
    an audit log with one row per message, ``quarantine`` holds the raw text of unscored messages,
    and ``reports`` holds per-batch counts. With ``stop_at_unknown_room``, a batch containing an
    unknown room fails before anything is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: Topics,
        out_dir: str,
        payload: Sequence[str] = (),
        stop_at_unknown_room: bool = False,
    ):
        self.topics, self.out_dir = topics, out_dir
        self.payload = payload
        self.stop_at_unknown_room = stop_at_unknown_room
        self.ledger = BatchTable(spark, f"{out_dir}/ledger", AUDIT_LOG_SCHEMA)
        self.quarantine = BatchTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)

    def deliver(self, scored: DataFrame, batch_key: str) -> None:
        """Write a ``score_messages`` batch to the audit log, then derive the other outputs from it."""
        has_outcome = {outcome: col("outcome") == outcome for outcome in OUTCOMES}
        if self.stop_at_unknown_room and (
            unknown_row := scored.filter(has_outcome["unknown_room"]).head()
        ):
            raise UnknownRoomError(
                f"room {unknown_row.room!r} at offset {unknown_row.msg_offset} of partition "
                f"{unknown_row.msg_partition} is unknown to the model"
            )
        text_if_rejected = when(~has_outcome["scored"], col("raw_text"))
        routed = route_predictions(scored, self.payload).withColumn(
            "raw_text", text_if_rejected
        )
        observed_df, observation = observe_counts(routed, **has_outcome)
        audit_log = self.ledger.write(observed_df, batch_key)

        self.topics.publish(
            audit_log.filter(has_outcome["scored"]).select("topic", "value"), batch_key
        )
        rejected = audit_log.filter(~has_outcome["scored"]).withColumnRenamed(
            "outcome", "reason"
        )
        self.quarantine.write(rejected, batch_key)
        write_report(
            scored.sparkSession,
            f"{self.out_dir}/reports/{batch_key}.json",
            observation.get,
        )


def start_scoring(
    messages: DataFrame, model: OccupancyModel, router: Router, runner: Progress
) -> StreamingQuery:
    """Score a message stream with a fixed model. The query is stateless and needs no shuffle."""
    return runner.for_each_batch(score_messages(messages, model), router.deliver)


def start_scoring_with_swaps(
    messages: DataFrame, store: ModelStore, router: Router, runner: Progress
) -> StreamingQuery:
    """Score each micro-batch with the model that ``store`` serves when the batch begins.

    The version is pinned in the checkpoint directory before any output is written, so a batch
    replayed after a model promotion uses the same model and no message reaches both topics.
    """
    spark = messages.sparkSession
    load_model = lru_cache(maxsize=1)(store.load)
    load_model(store.served_version())
    pinned_version_path = f"{runner.checkpoint_dir}/model_choice.json"

    def get_or_pin_version(batch_key: str) -> str:
        if not (version := read_record(spark, pinned_version_path).get(batch_key)):
            version = store.served_version()
            write_record(spark, pinned_version_path, {batch_key: version})
        return version

    def score_batch(batch_df: DataFrame, batch_key: str) -> None:
        version = get_or_pin_version(batch_key)
        router.deliver(
            score_messages(batch_df, load_model(version), version), batch_key
        )

    return runner.for_each_batch(messages, score_batch)


def start_routing(
    scores: DataFrame, topics: Topics, reports_dir: str, runner: Progress
) -> StreamingQuery:
    """Route already scored rows to topics as JSON and write per-batch counts."""

    def publish_batch(batch_df: DataFrame, batch_key: str) -> None:
        has_topic = col("topic").isNotNull()
        observed_df, observation = observe_counts(
            batch_df, routed=has_topic, unrouted=~has_topic
        )
        topics.publish(observed_df.filter(has_topic), batch_key)
        write_report(
            batch_df.sparkSession, f"{reports_dir}/{batch_key}.json", observation.get
        )

    routed = route_predictions(scores, JSON_PAYLOAD).select("topic", "value")
    return runner.for_each_batch(routed, publish_batch)
