"""Versioned tables in which each commit references a set of immutable subfolders."""

import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.storage import list_names, read_record, write_record
from roomtide.sources.tables import create_literal_df

_PREFIX = "rows-"


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: its subfolders and the writer's commit metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    note: object = None


@dataclass(frozen=True, eq=False)
class VersionedFolder:
    """The root directory of a versioned table. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str

    def latest(self) -> Version:
        """Return the latest committed version.

        Commits alternate between two manifest files, so a partial write leaves the other valid.
        """
        versions = [
            Version(**read_record(self.spark, self._record_path(n))) for n in (0, 1)
        ]
        return max(versions, key=lambda version: version.number)

    def retired_folders(self) -> list[str]:
        """List the folders that the latest version does not reference.

        Delete them only when no write is in progress and readers of older versions have finished.
        """
        current = set(self.latest().folders)
        referenced_roots, unreferenced = {
            folder.partition("/")[0] for folder in current
        }, []
        for name in list_names(self.spark, self.path):
            if name in referenced_roots:
                children = list_names(self.spark, f"{self.path}/{name}")
                unreferenced += {
                    f"{name}/{child}" for child in children if "=" in child
                } - current
            elif name.startswith(_PREFIX):
                unreferenced.append(name)
        return [f"{self.path}/{name}" for name in sorted(unreferenced)]

    def _new_name(self) -> str:
        return f"{_PREFIX}{uuid.uuid4().hex[:12]}"

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _commit(self, folders: list[str], metadata: object) -> None:
        version = Version(self.latest().number + 1, folders, metadata)
        write_record(self.spark, self._record_path(version.number), asdict(version))

    def _record_path(self, version_number: int) -> str:
        return f"{self.path}/_version-{version_number % 2}.json"
