"""Attach ground-truth labels from the motion stream to incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import add_seconds
from roomtide.operators.labels import (
    LABEL_VALIDITY_SECONDS,
    attach_labels,
    greatest_labels,
    extract_motion_labels,
)
from roomtide.operators.messages import has_room_and_time, parse_messages
from roomtide.schema import (
    MESSAGE_KEY,
    MESSAGE_KEY_FIELDS,
    ROOM_TIME_KEY,
    ROOM_TIME_FIELDS,
)
from roomtide.session import cached
from roomtide.sources.live_table import DerivedTable, LiveTable, KeyedTimeRanges
from roomtide.streaming.runner import Progress


class LabelledMessages:
    """A table of labelled messages, updated when motion readings arrive late.

    A stream-stream join would emit an unmatched message only after the watermark had passed it.
    Instead, each message is stored immediately and relabelled when a matching reading arrives.
    """

    def __init__(self, spark: SparkSession, path: str):
        motion_schema = f"{ROOM_TIME_FIELDS}, label INT"
        labelled_schema = (
            f"{MESSAGE_KEY_FIELDS}, {ROOM_TIME_FIELDS}, pir_time TIMESTAMP, label INT"
        )
        self.motion = LiveTable(spark, f"{path}/motion", motion_schema, greatest_labels)
        self.labelled = DerivedTable(spark, f"{path}/labelled", labelled_schema)

    def start(
        self, messages: DataFrame, readings: DataFrame, runner: Progress
    ) -> StreamingQuery:
        keyed_messages = (
            parse_messages(messages, ROOM_TIME_KEY)
            .filter(has_room_and_time())
            .select(*MESSAGE_KEY, *ROOM_TIME_KEY)
        )
        combined = keyed_messages.unionByName(
            extract_motion_labels(readings), allowMissingColumns=True
        )
        return runner.for_each_batch(combined, self._add)

    def read(self) -> DataFrame:
        return self.labelled.read()

    def _add(self, batch_df: DataFrame, batch_key: str) -> None:
        is_motion_row = col("label").isNotNull()
        with cached(batch_df):
            new_motion = self.motion.append(
                batch_key, batch_df.filter(is_motion_row).drop(*MESSAGE_KEY)
            )
            affected_filter = _get_nearby_time_ranges(new_motion, 0, 1).within
            new_messages = batch_df.filter(~is_motion_row).drop("label")
            messages = new_messages.unionByName(
                self.labelled.read(affected_filter).select(new_messages.columns)
            )
            nearby_motion = self.motion.read(
                _get_nearby_time_ranges(batch_df, -1, 0, 1).within
            )
            self.labelled.revise(
                batch_key, attach_labels(messages, nearby_motion), affected_filter
            )


def _get_nearby_time_ranges(df: DataFrame, *offsets: int) -> KeyedTimeRanges:
    """Return each room's time buckets at the given bucket offsets from its rows.

    Each bucket is ``LABEL_VALIDITY_SECONDS`` long.
    """
    times = array(
        *[add_seconds("time", offset * LABEL_VALIDITY_SECONDS) for offset in offsets]
    )
    return KeyedTimeRanges(
        df.select("room", explode(times).alias("time")),
        ["room"],
        LABEL_VALIDITY_SECONDS,
    )
