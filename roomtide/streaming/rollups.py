"""Live tables with one row per key, aggregated incrementally from each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from roomtide.operators.messages import has_room_and_time, is_complete, parse_messages
from roomtide.operators.readings import fuse_moments, to_sparse_wide_rows
from roomtide.schema import (
    FEATURE_FIELDS,
    FEATURE_STEMS,
    FEATURES,
    MESSAGE_KEY,
    MESSAGE_KEY_FIELDS,
    ROOM_TIME_KEY,
    ROOM_TIME_FIELDS,
    WIDE_SCHEMA,
)
from roomtide.sources.live_table import LiveTable, KeyedTimeRanges
from roomtide.streaming.runner import Progress

# CO2 concentration, in ppm, above which air is considered stale.
HIGH_CO2_THRESHOLD = 700

# Columns stored alongside room and time. Their order is the sort order used to rank messages.
_MESSAGE_DETAIL_COLUMNS = ("msg_time", *MESSAGE_KEY, *FEATURES)
_MESSAGE_FIELDS = (
    f"{ROOM_TIME_FIELDS}, msg_time TIMESTAMP, {MESSAGE_KEY_FIELDS}, {FEATURE_FIELDS}"
)


class DeduplicatedMessages:
    """Deduplicates messages by room and time, keeping the first one the broker received."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LiveTable(spark, path, _MESSAGE_FIELDS, self._earliest)

    def start(self, messages: DataFrame, runner: Progress) -> StreamingQuery:
        keyed_messages = parse_messages(messages).filter(has_room_and_time())
        return _start_table_sink(
            keyed_messages.select(*ROOM_TIME_KEY, *_MESSAGE_DETAIL_COLUMNS),
            self.table,
            runner,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("msg_time")

    @staticmethod
    def _earliest(messages: DataFrame) -> DataFrame:
        earliest = messages.groupBy(*ROOM_TIME_KEY).agg(
            F.min(struct(*_MESSAGE_DETAIL_COLUMNS)).alias("first")
        )
        return earliest.select(*ROOM_TIME_KEY, "first.*")


class WindowMeans:
    """Computes each room's mean measurements over sliding event-time windows."""

    _KEY = ("room", "window_start")
    _SUMS = {f"{stem}_sum": feature for feature, stem in FEATURE_STEMS.items()}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        base_fields = "room STRING, window_start TIMESTAMP, messages BIGINT, stale_messages BIGINT"
        schema = ", ".join([base_fields, *[f"{name} DOUBLE" for name in self._SUMS]])
        self.table = LiveTable(spark, path, schema, self._summed, "window_start")
        self.window = window("time", length, slide)

    def start(self, messages: DataFrame, runner: Progress) -> StreamingQuery:
        complete_messages = parse_messages(messages).filter(is_complete())
        partial_sums = complete_messages.select(
            "room",
            self.window["start"].alias("window_start"),
            lit(1).alias("messages"),
            (col("co2_value") > HIGH_CO2_THRESHOLD).cast("int").alias("stale_messages"),
            *[col(feature).alias(name) for name, feature in self._SUMS.items()],
        )
        return _start_table_sink(partial_sums, self.table, runner)

    def read(self) -> DataFrame:
        message_count = col("messages")
        means = [
            (col(f"{s}_sum") / message_count).alias(f"{s}_mean")
            for s in FEATURE_STEMS.values()
        ]
        stale_air = (2 * col("stale_messages") > message_count).alias("stale_air")
        return self.table.read().select(*self._KEY, message_count, *means, stale_air)

    def _summed(self, partial_sums: DataFrame) -> DataFrame:
        sum_columns = ("messages", "stale_messages", *self._SUMS)
        return partial_sums.groupBy(*self._KEY).agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )


class LatestRoomState:
    """Tracks each room's latest measurements. Late messages never overwrite newer ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LiveTable(
            spark, path, f"{_MESSAGE_FIELDS}, messages BIGINT", self._latest
        )

    def start(self, messages: DataFrame, runner: Progress) -> StreamingQuery:
        complete_messages = parse_messages(messages).filter(is_complete())
        states = complete_messages.select(
            *ROOM_TIME_KEY, *_MESSAGE_DETAIL_COLUMNS, lit(1).alias("messages")
        )
        return _start_table_sink(states, self.table, runner)

    def read(self) -> DataFrame:
        return self.table.read().select(*ROOM_TIME_KEY, *FEATURES, "messages")

    @staticmethod
    def _latest(states: DataFrame) -> DataFrame:
        latest = F.max(struct("time", *_MESSAGE_DETAIL_COLUMNS)).alias("latest")
        room_states = states.groupBy("room").agg(
            latest, F.sum("messages").alias("messages")
        )
        return room_states.select("room", "latest.*", "messages")


class SensorFusion:
    """Merges five sensor streams into wide rows, publishing each row as soon as it is complete.

    ``moments`` also stores incomplete rows, so the readings for a room and timestamp can arrive in
    different batches or across restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.moments = LiveTable(spark, f"{path}/moments", WIDE_SCHEMA, fuse_moments)
        self.completed = LiveTable(
            spark, f"{path}/completed", WIDE_SCHEMA, fuse_moments
        )

    def start(self, readings: DataFrame, runner: Progress) -> StreamingQuery:
        return runner.for_each_batch(to_sparse_wide_rows(readings), self._add)

    def read(self) -> DataFrame:
        return self.completed.read()

    def _add(self, readings: DataFrame, batch_key: str) -> None:
        updated_ranges = KeyedTimeRanges(
            self.moments.append(batch_key, readings), ["room"], seconds=1
        )
        self.completed.append(
            batch_key, self.moments.read(updated_ranges.within).dropna()
        )


def _start_table_sink(
    stream: DataFrame, table: LiveTable, runner: Progress
) -> StreamingQuery:
    return runner.for_each_batch(
        stream, lambda batch_df, batch_key: table.append(batch_key, batch_df)
    )
