"""Shared storage helpers and file operations that the DataFrame API does not provide.

All operations use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, closing, suppress

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
# Entries that identify a folder as complete or partial Spark table output.
_TABLE_CONTENT_GLOB = "{_SUCCESS,_temporary,part-*,sensor=*}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, ...]]:
    """Yield the relative path components of every file under ``folder``, including hidden ones."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    stack = [((), hadoop_path)] if fs.exists(hadoop_path) else []
    while stack:
        parts, hadoop_path = stack.pop()
        for entry in fs.listStatus(hadoop_path):
            path = entry.getPath()
            if entry.isDirectory():
                stack.append(((*parts, path.getName()), path))
            else:
                yield *parts, path.getName()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder written by this library to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def check_safe_to_overwrite(
    spark: SparkSession, path: str, content: str = _TABLE_CONTENT_GLOB
) -> None:
    """Raise if ``path`` is non-empty and contains no prior output matching the ``content`` glob.

    Without this check, Spark's overwrite mode would delete the contents of a mistyped path.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not len(fs.listStatus(hadoop_path)):
        return
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(content)
    if not len(fs.listStatus(hadoop_path, output_filter)):
        raise FileExistsError(f"{path} holds something other than earlier output")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small dict as a JSON file."""
    write_bytes(spark, path, f"{json.dumps(record, ensure_ascii=False)}\n".encode())


def read_record(spark: SparkSession, path: str) -> dict:
    """Read a ``write_record`` file. Return ``{}`` if it is missing or was truncated by a crash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        with closing(fs.open(hadoop_path)) as stream, suppress(json.JSONDecodeError):
            return json.loads(stream.readAllBytes())
    return {}


def get_or_init_number(
    spark: SparkSession, path: str, initializer: Callable[[], int]
) -> int:
    """Return the number stored at ``path``, setting it once from ``initializer`` if missing."""
    if not (record := read_record(spark, path)):
        record = {"value": initializer()}
        write_record(spark, path, record)
    return record["value"]


def write_report(spark: SparkSession, path: str, metrics: dict) -> None:
    """Log a job's metrics and write them as JSON alongside its output."""
    log.info("%s: %s", path, metrics)
    write_record(spark, path, metrics)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roomtide-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting prior output, and read the table back."""
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder.

    The result survives executor loss, has no lineage, and has a known size, which lets Spark
    decide whether to broadcast it.
    """
    return save_table(rows, new_temp_path(rows.sparkSession, f"scratch/{name}"))


class TempTables(AbstractContextManager):
    """Context manager for temporary materialized tables.

    Each table gets its own new folder. Only those folders are deleted, either when the context
    exits or when ``replace`` supersedes them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name = spark, name
        self._own_folders: list[str] = []

    def folder(self) -> str:
        self._own_folders.append(new_temp_path(self._spark, f"scratch/{self._name}"))
        return self._own_folders[-1]

    def add(self, rows: DataFrame) -> DataFrame:
        return save_table(rows, self.folder())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's table, then delete the previous ones."""
        table = self.add(rows)
        self._remove_all_but(1)
        return table

    def __exit__(self, *_) -> None:
        self._remove_all_but(0)

    def _remove_all_but(self, keep_count: int) -> None:
        while len(self._own_folders) > keep_count:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._own_folders.pop(0))
            fs.delete(hadoop_path, True)


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts all rows, and those matching each condition, on write.

    After the write, ``get`` on the returned observation gives the counts by name. Do not shuffle
    between this call and the write, because only the final stage counts each row exactly once.
    """
    observation = Observation()
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return rows.observe(observation, count("*").alias("rows"), *counts), observation
