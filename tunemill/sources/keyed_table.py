"""A partitioned Parquet table with one row per key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.operators.joins import join_on
from tunemill.sources.filesystem import (
    StoragePath,
    overwrite_written_partitions,
    read_parquet_if_present,
)
from tunemill.sources.workspace import OwnedPathRegistry, Workspace


class KeyedTable:
    """A table that upserts by dynamic partition overwrite, rewriting only the partitions with changed keys.

    The single extra keyword argument names the partition column and derives it from the keys, for example
    ``month=month_start("day")``. It must be low-cardinality and non-null. Concurrent writers are not supported.

    Spark replaces partitions one at a time, so a failure partway through could lose rows. New partitions are therefore
    first written to a journal, whose path is stored in the ``_swapping`` marker file until the swap completes. While
    the marker is set, readers get those partitions from the journal, and the next writer completes the swap first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        keys: Sequence[str],
        **partition: Column,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.keys = list(keys)
        ((self._partition_name, partition_expr),) = partition.items()
        self._partition = partition_expr.cast("string").alias(self._partition_name)
        self._swapping = StoragePath(spark, f"{path}/_swapping")

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given ``partitions``. A table that does not exist yet is treated as empty."""
        df = self._scan(self.path)
        if journal_path := self._swapping.read_text():
            journal_df = self._scan(f"{self.path}/{journal_path}")
            df = df.join(
                journal_df.select(self._partition_name).distinct(),
                self._partition_name,
                "anti",
            )
            df = df.unionByName(journal_df)
        if partitions is not None:
            df = df.filter(F.col(self._partition_name).isin(list(partitions)))
        return df.drop(self._partition_name)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and fully replace rows with matching keys, leaving other rows unchanged."""
        if not StoragePath(self.spark, self.path).exists():
            self.overwrite_partitions(df)
            return
        with self.changing(df.select(*self.columns)) as (existing_df, updates_df):
            self.overwrite_partitions(self.replaced(existing_df, updates_df))

    @contextmanager
    def changing(self, df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the existing rows of the affected partitions and a materialized ``df``, for a custom merge."""
        self._finish_swap()
        with Workspace(self.spark, "upsert") as workspace:
            updates_df, metrics = workspace.materialize_measured(
                df, partitions=F.collect_set(self._partition)
            )
            yield self.read(metrics["partitions"]), updates_df

    def replaced(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Return ``updates`` plus the rows of ``existing`` whose keys are not in ``updates``."""
        return join_on(
            existing, updates.select(*self.keys), self.keys, "anti", null_safe=True
        ).unionByName(updates)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite every partition that has rows in ``df``."""
        typed_df = df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )
        output_df = typed_df.select("*", self._partition)
        self._finish_swap()
        if not StoragePath(self.spark, self.path).exists():
            self.swap_in(output_df.hint("rebalance", self._partition_name))
            return
        owned_paths = OwnedPathRegistry(self.spark)
        journal_dir = f"_journal-{uuid.uuid4().hex}"
        output_df.hint("rebalance", self._partition_name).write.parquet(
            f"{self.path}/{journal_dir}/rows"
        )
        owned_paths.record_written(f"{self.path}/{journal_dir}")
        self._swapping.write_text(f"{journal_dir}/rows")
        self._finish_swap()
        owned_paths.remove(f"{self.path}/{journal_dir}")

    def swap_in(self, df: DataFrame) -> None:
        """Replace partitions with ``df``, which must include the partition column. No other step changes table data."""
        overwrite_written_partitions(df, self.path, self._partition_name)

    def _finish_swap(self) -> None:
        if journal_path := self._swapping.read_text():
            self.swap_in(self._scan(f"{self.path}/{journal_path}"))
            self._swapping.write_text("")

    def _scan(self, path: str) -> DataFrame:
        return read_parquet_if_present(
            self.spark, {**self.columns, self._partition_name: "string"}, path
        )
