"""Run NumPy and Arrow code inside Spark tasks on chunks of bounded size."""

import ctypes
import io
import re
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.llm.arrays import slices_by_size
from roomtide.session import configured, parallelism
from roomtide.sources.storage import (
    TempTables,
    get_qualified_uri,
    new_temp_path,
    write_bytes,
)

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]
# Maps column names to their values, as lists, NumPy arrays or Arrow arrays.
Columns = dict[str, object]

CHUNK_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def limit_batch_bytes(spark: SparkSession, max_bytes: int = 2 * CHUNK_BYTES) -> None:
    """Limit Arrow batches to about ``max_bytes``, unless the session already has a limit.

    The JVM and Python both hold several off-heap copies of a batch. Batch size does not affect
    results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, max_bytes)


def _prepare_session(spark: SparkSession) -> None:
    limit_batch_bytes(spark)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    path = f"{new_temp_path(spark, _PACKAGE_DIR.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(get_qualified_uri(spark, path))
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[TempTables]:
    """Provide temporary tables for a multi-step job, deleting shuffle files after each step."""
    with configured(spark, _SHUFFLE_CLEANUP_CONF, "true"), TempTables(
        spark, name
    ) as scratch:
        yield scratch


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_row_bytes, values.flatten()))
    if pa.types.is_list(values.type):
        return (
            4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            + 8
        )
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 8


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into non-empty chunks of about ``chunk_bytes``."""
    for batch in batches:
        row_sizes = sum(map(_row_bytes, batch.columns))
        chunk_count = max(1, round(row_sizes.sum() / chunk_bytes))
        for span in slices_by_size(row_sizes, row_sizes.sum() // chunk_count + 1):
            yield batch[span]


def iter_rows(batches: Batches) -> Rows:
    for chunk in iter_chunks(batches):
        yield from zip(*[column.to_pylist() for column in chunk.columns])


def batch_rows(rows: Rows, column_names: list[str]) -> Iterator[Columns]:
    """Buffer rows into columnar batches of about ``CHUNK_BYTES``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in row
        )
        if buffer_size >= CHUNK_BYTES:
            yield dict(zip(column_names, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield dict(zip(column_names, zip(*buffer)))


def _to_record_batches(results: Iterable[Columns], arrow_schema: pa.Schema) -> Batches:
    for columns in results:
        yield pa.RecordBatch.from_pydict(columns, arrow_schema)
    _release_free_memory()


def _release_free_memory() -> None:
    """Return freed memory to the OS; a reused worker's allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return _to_record_batches(func(batches), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes=CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Suited to large rows or per-row I/O."""
    names = StructType.fromDDL(schema).names
    return map_batches(
        df, lambda batches: batch_rows(func(iter_rows(batches)), names), schema
    )


def map_groups(
    df: DataFrame,
    sort_keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to sorted chunks of complete groups.

    Rows are grouped by the first of ``sort_keys``, which must be an integer column. Unlike
    ``applyInArrow``, this has no per-group overhead, which matters when most groups have two rows.
    """
    key = sort_keys[0]

    def iter_group_chunks(batches: Batches) -> Batches:
        pending = []
        for chunk in iter_chunks(batches):
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[-1]):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
        if pending:
            yield pa.concat_batches(pending)

    sorted_df = df.repartition(parallelism(df.sparkSession), key).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_df, lambda batches: map(func, iter_group_chunks(batches)), schema
    )


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``input_column``, replacing any of the same name.

    Only ``input_column`` is sent to Python, and no shuffle is needed.
    """
    _prepare_session(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = iter_chunks(
            (pa.record_batch({"value": array}) for array in batches), chunk_bytes
        )
        for batch in _to_record_batches(
            (func(chunk["value"]) for chunk in chunks), arrow_schema
        ):
            yield batch.to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its output.
    udf_expr = compute_columns.asNondeterministic()(input_column)
    temp_column = f"result_{uuid.uuid4().hex}"
    output_columns = {name: col(temp_column)[name] for name in arrow_schema.names}
    return (
        df.withColumn(temp_column, udf_expr)
        .withColumns(output_columns)
        .drop(temp_column)
    )
