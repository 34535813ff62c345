"""Append-only tables for streaming output.

Each micro-batch writes to its own directories. A replayed batch overwrites them, so writes are idempotent and
at-least-once delivery yields exactly-once output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.sources.filesystem import (
    StoragePath,
    literal_glob,
    create_empty_df,
    overwrite_written_partitions,
    read_parquet_if_present,
)
from tunemill.sources.workspace import OwnedPathRegistry, observe_metrics


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return a hash bucket for tables with no natural partition column. ``num_buckets`` must never change."""
    return F.pmod(F.xxhash64(key), num_buckets)


class BatchLog:
    """A Parquet table partitioned by ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, columns: schemas.Columns):
        self.spark = spark
        self.path = path
        self.columns = columns

    def write(self, rows: DataFrame, batch_id: int, /, **aggregates: Column) -> dict:
        """Overwrite one batch with ``rows`` and return the batch-level ``aggregates`` observed during the write."""
        rows, get_metrics = observe_metrics(rows.select(*self.columns), aggregates)
        rows.write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}", compression="zstd"
        )
        return get_metrics()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all batches, or only ``batch_ids`` without listing any other directory."""
        batch_dirs = (
            None
            if batch_ids is None
            else [f"batch_id={batch_id}" for batch_id in batch_ids]
        )
        return read_parquet_if_present(self.spark, self.columns, self.path, batch_dirs)


class PartitionedLog:
    """A Parquet table partitioned by time period or key bucket, then by ``batch_id``.

    A batch lists and reads only the partitions it needs, so its cost does not grow with the stream's history.
    The single extra keyword argument gives the partition column's name and expression, whose values must consist of
    plain letters, digits and signs.

    Each batch is rebalanced to limit the number of files per partition. If batches touch only a few partitions, set
    ``gathered=False`` to skip the shuffle and let each task write its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        gathered: bool = True,
        **partition: Column,
    ):
        self._gathered = gathered
        self.spark = spark
        self.path = path
        self.columns = columns
        ((self._partition_name, self._partition),) = partition.items()

    def write(self, rows: DataFrame, batch_id: int, /, **aggregates: Column) -> dict:
        """Overwrite one batch with ``rows`` and return the batch-level ``aggregates`` observed during the write."""
        partition_col = self._partition_name
        output_df = rows.select(*self.columns, self._partition.alias(partition_col))
        if self._gathered:
            output_df = output_df.hint("rebalance", partition_col)
        rows, get_metrics = observe_metrics(
            output_df.withColumn("batch_id", F.lit(batch_id)), aggregates
        )
        overwrite_written_partitions(rows, self.path, partition_col, "batch_id")
        return get_metrics()

    def partitions(self) -> list[str]:
        """List the partition values that have data."""
        partition_dirs = StoragePath(self.spark, self.path).visible_children()
        return [
            directory.removeprefix(f"{self._partition_name}=")
            for directory in partition_dirs
        ]

    def read(self) -> DataFrame:
        """Read the whole table."""
        return read_parquet_if_present(self.spark, self.columns, self.path)

    def read_part(self, partitions: Iterable[object], batch_ids: range) -> DataFrame:
        """Read the rows written to ``partitions`` by a range of batches."""
        partition_dirs = [f"{self._partition_name}={value}" for value in partitions]
        df = read_parquet_if_present(
            self.spark,
            {**self.columns, "batch_id": "bigint"},
            self.path,
            partition_dirs,
        )
        return df.filter(
            F.col("batch_id").between(batch_ids.start, batch_ids.stop - 1)
        ).drop("batch_id")


class RunningTotals:
    """Per-batch partial aggregates, partitioned like a :class:`PartitionedLog`. Batch IDs must increase.

    Batches only append. Once a partition that a batch writes to has ``compaction_threshold`` directories, they are
    compacted into one named ``before=<batch>``, which bounds the number a reader opens. Superseded directories are
    deleted if this instance wrote them; otherwise they are left in place and never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        merge: Callable[[DataFrame], DataFrame],
        compaction_threshold: int = 16,
        gathered: bool = True,
        **partition: Column,
    ):
        self._log = PartitionedLog(spark, path, columns, gathered, **partition)
        ((self._partition_name, self.partition),) = partition.items()
        self._merge = merge
        self._fold_every = compaction_threshold
        self._made = OwnedPathRegistry(spark)

    def add(self, rows: DataFrame, batch_id: int, /, **aggregates: Column) -> dict:
        """Append one batch and return the affected ``partitions`` along with the observed ``aggregates``."""
        metrics = self._log.write(
            rows, batch_id, partitions=F.collect_set(self.partition), **aggregates
        )
        for partition in metrics["partitions"]:
            self._made.record_written(f"{self._folder(partition)}/batch_id={batch_id}")
        if batch_id >= self._fold_every:
            self._fold(metrics["partitions"], batch_id)
        return metrics

    def contribution(self, partitions: Iterable[object], batch_id: int) -> DataFrame:
        """Read one batch's rows from the ``partitions`` it wrote to."""
        return self._scan(
            [
                f"{self._folder(partition)}/batch_id={batch_id}"
                for partition in partitions
            ]
        )

    def parts(
        self, partitions: Iterable[object] | None = None, before: float = inf
    ) -> DataFrame:
        """Read the partial aggregates of ``partitions`` for batch IDs below ``before``; by default, all of them."""
        selected = self.partitions() if partitions is None else partitions
        return self._scan(
            [
                path
                for partition in selected
                for path in self._live_folders(partition, before)
            ]
        )

    def totals(
        self, partitions: Iterable[object] | None = None, before: float = inf
    ) -> DataFrame:
        """Merge the partial aggregates from :meth:`parts` into totals."""
        return self._merge(self.parts(partitions, before))

    def partitions(self) -> list[str]:
        """List the partitions that any batch has written to."""
        return self._log.partitions()

    def _fold(self, partitions: Iterable[object], batch_id: int) -> None:
        """Compact the batches before ``batch_id``. The current batch is excluded because it may still be replayed."""
        active_dirs = {
            partition: self._live_folders(partition, batch_id)
            for partition in partitions
        }
        to_compact = [
            partition
            for partition, paths in active_dirs.items()
            if len(paths) >= self._fold_every
        ]
        if not to_compact:
            return
        partition_col = self._partition_name
        df = self.totals(to_compact, batch_id).withColumns(
            {partition_col: self.partition, "before": F.lit(batch_id)}
        )
        overwrite_written_partitions(
            df.hint("rebalance", partition_col), self._log.path, partition_col, "before"
        )
        for partition in to_compact:
            self._made.record_written(f"{self._folder(partition)}/before={batch_id}")
            superseded_dirs = set(active_dirs[partition]).difference(
                self._live_folders(partition, batch_id)
            )
            for path in filter(self._made.owns, superseded_dirs):
                self._made.remove(path)

    def _live_folders(self, partition: object, before: float) -> list[str]:
        """List the directories of a partition's latest compaction and the batches since, as of ``before``."""
        partition_dir = self._folder(partition)
        ids_by_prefix = {"before": [], "batch_id": []}
        for child in StoragePath(self._log.spark, partition_dir).visible_children():
            prefix, _, batch_id = child.partition("=")
            ids_by_prefix[prefix].append(int(batch_id))
        compaction_id = max(
            (n for n in ids_by_prefix["before"] if n <= before), default=0
        )
        batch_dirs = [
            f"{partition_dir}/batch_id={n}"
            for n in ids_by_prefix["batch_id"]
            if compaction_id <= n < before
        ]
        return (
            [f"{partition_dir}/before={compaction_id}", *batch_dirs]
            if compaction_id
            else batch_dirs
        )

    def _folder(self, partition: object) -> str:
        return f"{self._log.path}/{self._partition_name}={partition}"

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self._log.spark
        columns = self._log.columns
        if not paths:
            return create_empty_df(spark, columns)
        return spark.read.schema(schemas.to_ddl(columns)).parquet(
            *map(literal_glob, paths)
        )
