"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.plans import discover_jobs
from roomtide.sources.tables import TABLE_SCHEMAS

JOBS = discover_jobs()
NAN, INF = math.nan, math.inf
MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)


def get_sample_data_dir(scale: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return f"{base_dir}/{scale}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, a day, month and time slice boundary."""
    return MIDNIGHT + timedelta(seconds=seconds)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def append_rows(data_dir: Path, name: str, rows: list[tuple]) -> str:
    """Append rows to a standard table as one Parquet file and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(create_arrow_table(rows, TABLE_SCHEMAS[name]), table_dir / file_name)
    return str(data_dir)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        append_rows(data_dir, name, rows)
    return str(data_dir)


def write_files(output_dir: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order, converting timestamps to UTC and NaN to "NaN" so it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return list(zip(*columns))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(cell):
    if isinstance(cell, datetime):
        return cell.astimezone(UTC)
    return "NaN" if isinstance(cell, float) and math.isnan(cell) else cell


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sql_twin(name: str) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and unordered rows. Float tolerance covers summation order."""
    actual, expected = (_sort_table(result) for result in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def _sort_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    timestamp_type = pa.timestamp("us", "UTC")
    columns = {
        name: (
            column.cast(timestamp_type)
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def compute_rank_auc(labels, scores) -> float:
    """Compute ROC AUC from the ranks of the positive examples, averaging tied ranks."""
    is_positive = np.asarray(labels) == 1
    n_positive = is_positive.sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )
