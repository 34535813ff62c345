"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tunemill import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(20,6)": pa.decimal128(20, 6),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


_NON_NULL_DEFAULTS = {
    "source_file": "delivery.csv",
    "landed_at": utc("2025-01-05"),
    "fetched_at": utc("2025-01-05"),
}


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``output_dir`` as Parquet. Omitted tables are empty; omitted columns without a default are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in schemas.TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        rows = [{**_NON_NULL_DEFAULTS, **row} for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts for :func:`write_tables` from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def fetch_one_row(sql: str, data_dir: str, **extra_tables: pa.Table) -> dict:
    """Run a query that must produce exactly one row and return that row."""
    (row,) = run_sql(sql, data_dir, **extra_tables).to_pylist()
    return row


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as timezone-naive UTC."""
    table = _normalize_result(result)
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def in_background(
    work: Callable[[Hashable], object], cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``work`` to a thread pool for each case and yield the futures, keyed by case.

    Small Spark jobs spend most of their time waiting, so running them concurrently saves minutes.
    """
    with ThreadPoolExecutor(6) as pool:
        try:
            yield {case: pool.submit(work, case) for case in cases}
        finally:
            pool.shutdown(cancel_futures=True)


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
