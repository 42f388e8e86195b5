"""A directory-based model registry with numbered versions, one of which is served."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from roomtide.models.occupancy import OccupancyModel
from roomtide.sources import storage

_VERSION_PATTERN = re.compile(r"v\d{6}")


@dataclass(frozen=True)
class ModelStore:
    """A versioned model store that serves the latest fully written version.

    Versions are never modified or deleted, so an interrupted write cannot corrupt the served model.
    """

    spark: SparkSession
    path: str

    def promote(self, model: OccupancyModel) -> str:
        """Save ``model`` as the new served version and return the version name."""
        latest = max((int(version[1:]) for version in self._versions()), default=0)
        version = f"v{latest + 1:06d}"
        model.save(f"{self.path}/{version}")
        storage.write_record(self.spark, self._marker(version), {"version": version})
        return version

    def served_version(self) -> str:
        for version in reversed(self._versions()):
            if storage.exists(self.spark, self._marker(version)):
                return version
        raise FileNotFoundError(f"no model has been promoted in {self.path}")

    def load(self, version: str | None = None) -> OccupancyModel:
        """Load the given model ``version``, defaulting to the served version."""
        return OccupancyModel.load(f"{self.path}/{version or self.served_version()}")

    def _versions(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, storage.list_names(self.spark, self.path)
            )
        )

    def _marker(self, version: str) -> str:
        return f"{self.path}/{version}/_COMPLETE"
