"""A partitioned Parquet table with atomic partition replacement.

Each write puts its partitions in a new directory, then commits a small manifest that references them.
Data files are immutable, so a job that fails midway leaves the table unchanged, and an existing
DataFrame stays readable after later writes.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, pmod, xxhash64

from roomtide.functions.clock import DAY
from roomtide.sources.storage import get_or_init_number
from roomtide.sources.versions import VersionedFolder

# Maximum number of tasks writing a partition that is below Spark's skew threshold.
WRITERS_PER_PARTITION = 8


def period_seconds(spark: SparkSession, path: str, days: int) -> int:
    """Return the partition period, in seconds, of the table at ``path``. It is fixed at creation."""
    stored_days = get_or_init_number(spark, f"{path}/_period_days.json", lambda: days)
    if stored_days != days:
        raise ValueError(f"{path} has partitions of {stored_days} days, not of {days}")
    return days * DAY


def collect_partition_ids(df: DataFrame, partition: Column) -> set[int]:
    """Collect the partition IDs in ``df``. Their count is bounded by date range, not data volume."""
    return {
        partition_id
        for (partition_id,) in df.select(partition).dropna().distinct().collect()
    }


@dataclass(frozen=True, eq=False)
class UpsertTable(VersionedFolder):
    """A versioned table partitioned by ``partition``, a non-null integer expression."""

    partition: Column

    def partitions(self) -> set[int]:
        return set(map(_parse_partition_id, self.latest().folders))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing other partitions' files."""
        folders = self.latest().folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_id(folder) in partitions
            ]
        return self._rows_in(folders)

    def overwrite(self, df: DataFrame) -> None:
        self.replace(self.partitions(), df)

    def replace(
        self, partitions: Collection[int], df: DataFrame, metadata: object = None
    ) -> None:
        """Replace ``partitions`` with ``df``, clearing any of them that has no rows in ``df``."""
        retained = [
            name
            for name in self.latest().folders
            if _parse_partition_id(name) not in partitions
        ]
        folder = self._new_name()
        written_ids = self._write(df, folder)
        if conflicts := written_ids.intersection(map(_parse_partition_id, retained)):
            raise ValueError(
                f"rows for partitions {sorted(conflicts)} would displace stored rows"
            )
        self._commit(
            retained
            + [f"{folder}/part={partition_id}" for partition_id in sorted(written_ids)],
            metadata,
        )

    def _write(self, df: DataFrame, folder: str) -> set[int]:
        """Write ``df`` to ``folder`` and return the IDs of the partitions written.

        Rebalancing coalesces a small partition into one file and splits a large one across many.
        """
        # Exclude doubles from the salt: floating-point sums can differ when a task is retried.
        hash_columns = [name for name, dtype in df.dtypes if dtype != "double"]
        observation = Observation()
        (
            df.withColumn("part", self.partition)
            .withColumn("writer", pmod(xxhash64(*hash_columns), WRITERS_PER_PARTITION))
            .hint("rebalance", "part", "writer")
            .drop("writer")
            .observe(observation, collect_set("part").alias("parts"))
            .write.parquet(f"{self.path}/{folder}", partitionBy="part")
        )
        return set(observation.get["parts"])


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])
