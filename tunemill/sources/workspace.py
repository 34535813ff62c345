"""Scratch space on shared storage. All file deletion in the library goes through this module."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunemill.concurrency import run_concurrently
from tunemill.sources.filesystem import StoragePath

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tunemill-"))
    return sc.getCheckpointDir()


def observe_metrics(
    rows: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach ``aggregates`` to ``rows`` as observed metrics, and return the DataFrame and a getter for the metrics.

    Call the getter after writing the DataFrame; no extra pass is needed. Metric values may be numbers,
    booleans, strings or arrays of those types.
    """
    if not aggregates:
        return rows, dict
    observation = Observation()
    metrics = F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    observed_df = rows.observe(
        observation, F.to_json(metrics, {"ignoreNullFields": "false"}).alias("values")
    )
    return observed_df, lambda: json.loads(observation.get["values"])


class OwnedPathRegistry:
    """Tracks the folders created by one run and restricts deletion to those folders and their contents."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: set[str] = set()

    def record_written(self, path: str) -> None:
        """Record that this run wrote the entire folder ``path``."""
        self._made.add(StoragePath(self.spark, path).qualified())

    def owns(self, path: str) -> bool:
        """Return whether this run created ``path`` or one of its ancestors."""
        segments = StoragePath(self.spark, path).qualified().split("/")
        return not self._made.isdisjoint(accumulate(segments, "{}/{}".format))

    def remove(self, path: str) -> None:
        """Delete ``path``, or raise ``PermissionError`` if this run does not own it."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")
        target = _RemovablePath(self.spark, path)
        target.remove()
        self._made.discard(target.qualified())


class Workspace(OwnedPathRegistry):
    """A private temporary folder for one run.

    The folder is created under the session's shared checkpoint directory. It is kept until the application exits,
    because lazy DataFrames may still read from it. When used as a context manager, it is deleted on leaving the block.
    """

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark)
        root = _RemovablePath(
            spark, f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
        )
        root.make_folder()
        root.remove_at_exit()
        self.root = root.qualified()
        self.record_written(self.root)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove(self.root)

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.root}/{name}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back.

        This truncates lineage in a way that survives executor loss, avoids recomputation on
        reuse, and gives downstream joins accurate size statistics.
        """
        path = self.path(f"table-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def materialize_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize several independent DataFrames concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.materialize, df) for df in dfs)
        )

    def materialize_measured(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and also return the global ``aggregates`` observed during the write."""
        observed_df, get_metrics = observe_metrics(rows, aggregates)
        return self.materialize(observed_df), get_metrics()


class _RemovablePath(StoragePath):
    def remove(self) -> None:
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._store.deleteOnExit(self._path)
