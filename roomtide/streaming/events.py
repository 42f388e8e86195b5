"""Live event tables derived from consecutive rows, regardless of the time gap between them.

Both jobs store the aggregated input, a summary with one row per series and day, and the event
tables. A day's events depend only on that day's input and the summaries of other days, so a late
row triggers recomputation of its own series and day, plus the few days whose boundary state it
changes. Only changed events are written.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roomtide.functions.clock import DAY, period_index, seconds_between
from roomtide.functions.occupancy import has_room, is_active
from roomtide.operators.messages import parse_messages
from roomtide.session import cached
from roomtide.sources.live_table import DerivedTable, LiveTable, KeyedTimeRanges
from roomtide.streaming.runner import Progress


class ActivityChanges:
    """Tracks transitions between active and idle predictions per model version and room."""

    SERIES = ("model_version", "room")

    def __init__(self, spark: SparkSession, path: str):
        state_schema = (
            "model_version STRING, room STRING, time TIMESTAMP, active BOOLEAN"
        )
        summary_schema = f"{state_schema}, ends_active BOOLEAN, last_flip TIMESTAMP"
        change_schema = f"{state_schema}, previous_change TIMESTAMP"
        self.moments = LiveTable(
            spark, f"{path}/moments", state_schema, self._any_active
        )
        self.days = DerivedTable(spark, f"{path}/days", summary_schema)
        self.changes = DerivedTable(spark, f"{path}/changes", change_schema)

    def start(self, scores: DataFrame, runner: Progress) -> StreamingQuery:
        predictions = scores.select(*self.SERIES, "time", is_active().alias("active"))
        return runner.for_each_batch(predictions.dropna(), self._add)

    def read(self) -> DataFrame:
        return self.changes.read()

    def _any_active(self, predictions: DataFrame) -> DataFrame:
        return predictions.groupBy(*self.SERIES, "time").agg(
            bool_or("active").alias("active")
        )

    def _add(self, predictions: DataFrame, batch_key: str) -> None:
        updated_ranges = KeyedTimeRanges(
            self.moments.append(batch_key, predictions), self.SERIES, DAY
        )
        summaries = self._summaries(self.moments.read(updated_ranges.within))
        self.days.revise(batch_key, summaries, updated_ranges.within)
        with cached(self._day_openings(updated_ranges)) as day_starts:
            stale_filter = KeyedTimeRanges(
                day_starts.filter("stale"), self.SERIES, DAY
            ).within
            self.changes.revise(
                batch_key,
                self._changes(self.moments.read(stale_filter), day_starts),
                stale_filter,
            )

    def _flips_within_days(self, states: DataFrame) -> DataFrame:
        """Return each day's first row (null ``was_active``) and its later state transitions."""
        intraday_window = Window.partitionBy(*self.SERIES, "day").orderBy("time")
        return (
            states.withColumn("day", period_index("time", DAY))
            .withColumn("was_active", lag("active").over(intraday_window))
            .filter(~col("active").eqNullSafe(col("was_active")))
        )

    def _summaries(self, states: DataFrame) -> DataFrame:
        """Return the first row, final state and last intraday transition per series and day."""
        daily_groups = self._flips_within_days(states).groupBy(*self.SERIES, "day")
        return daily_groups.agg(
            F.min("time").alias("time"),
            min_by("active", "time").alias("active"),
            max_by("active", "time").alias("ends_active"),
            F.max(when(col("was_active").isNotNull(), col("time"))).alias("last_flip"),
        ).drop("day")

    def _day_openings(self, updated_ranges: KeyedTimeRanges) -> DataFrame:
        """Return the state carried into each series and day, flagging days to recompute.

        An intraday transition is a change regardless of earlier days, so invalidation does not
        propagate past the day that contains it.
        """
        series_window = Window.partitionBy(*self.SERIES).orderBy("time")
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        opens_with_change = ~col("active").eqNullSafe(
            lag("ends_active").over(series_window)
        )
        last_change = coalesce("last_flip", when(col("opens_with_change"), col("time")))
        last_updated_day = F.max(when(col("touched"), col("day"))).over(series_window)
        last_transition_day = period_index(
            F.max("last_flip").over(preceding_window), DAY
        )
        return (
            updated_ranges.marked(self.days.read(updated_ranges.same_keys))
            .withColumn("day", period_index("time", DAY))
            .withColumn("opens_with_change", opens_with_change)
            .select(
                *self.SERIES,
                "day",
                "time",
                "opens_with_change",
                F.max(last_change).over(preceding_window).alias("inherited_change"),
                (
                    last_updated_day >= coalesce(last_transition_day, last_updated_day)
                ).alias("stale"),
            )
        )

    def _changes(self, states: DataFrame, day_starts: DataFrame) -> DataFrame:
        intraday_window = Window.partitionBy(*self.SERIES, "day").orderBy("time")
        previous_change = coalesce(
            lag("time").over(intraday_window), "inherited_change"
        )
        return (
            self._flips_within_days(states)
            .join(day_starts.drop("time"), [*self.SERIES, "day"])
            .filter(col("was_active").isNotNull() | col("opens_with_change"))
            .select(
                *self.SERIES, "time", "active", previous_change.alias("previous_change")
            )
        )


class SilenceAlerts:
    """Alerts on gaps in a room's messages; ``heard_again`` is null while an alert is open.

    Gaps are measured in broker time: an alert opens once any message is more than ``limit_seconds``
    newer than the room's latest. A time bucket of that length cannot contain a longer gap, so
    ``heard`` stores only the first and last arrival per bucket. Messages without a room are stored
    under the empty string and only advance the current time.
    """

    def __init__(self, spark: SparkSession, path: str, limit_seconds: int = 300):
        def create_interval_table(name: str, *periods: Column) -> LiveTable:
            schema = "room STRING, first_heard TIMESTAMP, last_heard TIMESTAMP"
            merge_fn = partial(_merge_intervals, periods)
            return LiveTable(spark, f"{path}/{name}", schema, merge_fn, "last_heard")

        alert_schema = "room STRING, last_heard TIMESTAMP, heard_again TIMESTAMP"
        self.limit_seconds = limit_seconds
        self.day = period_index("last_heard", DAY)
        self.heard = create_interval_table(
            "heard", self.day, period_index("last_heard", limit_seconds)
        )
        self.days = create_interval_table("days", self.day)
        self.rooms = create_interval_table("rooms")
        self.closed = DerivedTable(spark, f"{path}/closed", alert_schema, "last_heard")
        self.open = DerivedTable(spark, f"{path}/open", alert_schema, "last_heard")

    def start(self, messages: DataFrame, runner: Progress) -> StreamingQuery:
        arrivals = parse_messages(messages, ["room"]).select(
            coalesce("room", lit("")).alias("room"),
            col("msg_time").alias("first_heard"),
            col("msg_time").alias("last_heard"),
        )
        return runner.for_each_batch(arrivals, self._add)

    def read(self) -> DataFrame:
        return self.closed.read().unionByName(self.open.read())

    def _add(self, arrivals: DataFrame, batch_key: str) -> None:
        daily_intervals = self.days.append(
            batch_key, self.heard.append(batch_key, arrivals)
        )
        self.rooms.append(batch_key, daily_intervals)
        self.open.revise(batch_key, self._open_alerts())
        with cached(
            self._day_endings(
                KeyedTimeRanges(daily_intervals, ["room"], DAY, "last_heard")
            )
        ) as day_ends:
            stale_filter = KeyedTimeRanges(day_ends, ["room"], DAY, "last_heard").within
            self.closed.revise(
                batch_key,
                self._silences(self.heard.read(stale_filter), day_ends),
                stale_filter,
            )

    def _too_long(self, end_time: Column | str) -> Column:
        return seconds_between("last_heard", end_time) > self.limit_seconds

    def _open_alerts(self) -> DataFrame:
        rooms = self.rooms.read()
        silent_rooms = rooms.filter(
            has_room() & self._too_long(rooms.agg(F.max("last_heard")).scalar())
        )
        null_end_time = lit(None).cast("timestamp").alias("heard_again")
        return silent_rooms.select("room", "last_heard", null_end_time)

    def _day_endings(self, updated_ranges: KeyedTimeRanges) -> DataFrame:
        """Return a room's last and next arrival for each updated day and the day preceding it."""
        room_window = Window.partitionBy("room").orderBy("last_heard")
        return (
            updated_ranges.marked(
                self.days.read(updated_ranges.same_keys).filter(has_room())
            )
            .withColumn("heard_again", lead("first_heard").over(room_window))
            .withColumn("stale", col("touched") | lead("touched").over(room_window))
            .filter("stale")
            .select("room", "last_heard", "heard_again")
        )

    def _silences(self, intervals: DataFrame, day_ends: DataFrame) -> DataFrame:
        intraday_window = Window.partitionBy("room", self.day).orderBy("last_heard")
        next_arrival = lead("first_heard").over(intraday_window).alias("heard_again")
        intraday_gaps = intervals.select("room", "last_heard", next_arrival)
        return intraday_gaps.unionByName(day_ends).filter(self._too_long("heard_again"))


def _merge_intervals(periods: tuple[Column, ...], spans: DataFrame) -> DataFrame:
    """Merge each room's intervals that fall in the same period."""
    merged = spans.groupBy("room", *periods).agg(
        F.min("first_heard").alias("first_heard"),
        F.max("last_heard").alias("last_heard"),
    )
    return merged.select(*spans.columns)
