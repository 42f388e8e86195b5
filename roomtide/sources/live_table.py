"""Append-only, merge-on-read streaming tables in which each batch writes only its changes.

Each batch is written as one run, and runs are merged on read. Once ``RUNS_PER_MERGE`` runs of the
same tier accumulate, they are compacted into one. This limits read and write amplification: there
are few runs to read, and a row is rewritten only once each time the batch count grows by that
factor.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomtide.functions.clock import DAY, is_on_days, period_index
from roomtide.sources.upsert_table import collect_partition_ids
from roomtide.sources.versions import VersionedFolder

Transform = Callable[[DataFrame], DataFrame]

RUNS_PER_MERGE = 32


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTimeRanges:
    """The time buckets that ``rows`` fall into, for each value of ``keys``."""

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], seconds: int, time: str = "time"
    ):
        self._keys = list(keys)
        self._span = period_index(time, seconds).alias("span")
        self._spans = rows.select(*keys, self._span).distinct()
        self._on_its_days = is_on_days(
            time, collect_partition_ids(rows, period_index(time, DAY))
        )

    def within(self, rows: DataFrame) -> DataFrame:
        """Return rows matching a key and time bucket. Row groups for other days are skipped."""
        pruned = rows.filter(self._on_its_days).select("*", self._span)
        return pruned.join(self._spans, self._spans.columns, "left_semi").select(
            rows.columns
        )

    def same_keys(self, rows: DataFrame) -> DataFrame:
        """Return rows with a matching key, regardless of time."""
        return rows.join(self._spans, self._keys, "left_semi")

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add a ``touched`` column that flags rows matching a key and time bucket."""
        buckets = self._spans.withColumn("touched", lit(True))
        joined = rows.select("*", self._span).join(buckets, self._spans.columns, "left")
        return joined.fillna(False, ["touched"]).drop("span")


@dataclass(frozen=True, eq=False)
class LiveTable(VersionedFolder):
    """A merge-on-read table in which ``combine`` reduces rows of ``schema`` to one per key.

    If ``combine`` is associative and commutative, the result does not depend on how the input was
    batched or ordered. Files are sorted by the ``time`` column.
    """

    combine: Transform
    time: str = "time"

    def read(self, key_filter: Transform = _identity) -> DataFrame:
        """Return the current rows, optionally limited to the keys selected by ``key_filter``."""
        runs = self.latest().folders
        filtered = key_filter(self._rows_in(runs))
        return (
            self.combine(filtered).select(filtered.columns)
            if len(runs) > 1
            else filtered
        )

    def append(self, batch_key: str, rows: DataFrame) -> DataFrame:
        """Append a batch and return it as stored. Replaying the latest batch is a no-op."""
        latest = self.latest()
        if latest.note and latest.note["batch"] == batch_key:
            return self._rows_in([latest.note["run"]])
        run = self._write(rows)
        runs = [*latest.folders, run]
        batch_count = latest.number + 1
        while batch_count % RUNS_PER_MERGE == 0:
            runs[-RUNS_PER_MERGE:] = [
                self._write(self._rows_in(runs[-RUNS_PER_MERGE:]))
            ]
            batch_count //= RUNS_PER_MERGE
        self._commit(runs, {"batch": batch_key, "run": run})
        return self._rows_in([run])

    def _write(self, rows: DataFrame) -> str:
        run = self._new_name()
        self.combine(rows).sortWithinPartitions(self.time).write.parquet(
            f"{self.path}/{run}"
        )
        return run


class DerivedTable:
    """A changelog-backed table of distinct rows. A negative ``copies`` value retracts a row."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str = "time"):
        self._log = LiveTable(
            spark, path, f"{schema}, copies BIGINT", _consolidate_changes, time
        )

    def read(self, key_filter: Transform = _identity) -> DataFrame:
        return self._log.read(key_filter).drop("copies")

    def revise(
        self, batch_key: str, rows: DataFrame, key_filter: Transform = _identity
    ) -> None:
        """Replace the rows selected by ``key_filter`` with ``rows``, writing only the changes."""
        retractions = self.read(key_filter).withColumn("copies", lit(-1))
        self._log.append(
            batch_key, retractions.unionByName(rows.withColumn("copies", lit(1)))
        )


def _consolidate_changes(rows: DataFrame) -> DataFrame:
    net_changes = rows.groupBy(*rows.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return net_changes.filter(col("copies") != 0)
