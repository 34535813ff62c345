"""External table registration and required-column validation."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tunemill import schemas


@dataclass(frozen=True)
class ColumnCheck:
    """The result of a column check. ``missing`` follows the order of the required columns."""

    missing: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether all required columns are present."""
        return not self.missing

    @property
    def message(self) -> str:
        """A human-readable summary for logs and alerts."""
        if self.passed:
            return "No required column is missing."
        return f"Required columns missing: {', '.join(self.missing)}"


def check_columns(
    columns: Iterable[str], required: Sequence[str] = schemas.REQUIRED_COLUMNS
) -> ColumnCheck:
    """Check for required columns by exact name. Extra columns, types and values are ignored."""
    column_names = set(columns)
    return ColumnCheck(tuple(name for name in required if name not in column_names))


def table_name_for(prefix: str, location: str) -> str:
    """Build a deterministic table name, using a checksum of ``location`` to distinguish it from other locations."""
    return f"{prefix}_{zlib.crc32(location.encode()):08x}"


def register_table(
    spark: SparkSession, name: str, location: str, source: str, **options: str
) -> None:
    """Register the files at ``location`` as an external table, inferring the schema again each time."""
    unregister_table(spark, name)
    spark.catalog.createTable(name, path=location, source=source, **options)


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Raise for a managed table, since dropping it would delete its data."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
