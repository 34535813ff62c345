"""Path and Parquet table utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from threading import Lock
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tunemill import schemas

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_listing_lock = Lock()


class StoragePath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._store.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._store.isDirectory(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._path)

    def modified_at(self) -> int:
        """Return the file's modification time in milliseconds since the epoch."""
        return self._store.getFileStatus(self._path).getModificationTime()

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child matches the glob ``pattern``, or false if the directory is missing."""
        return bool(
            self._store.globStatus(
                self._hadoop_path(f"{literal_glob(self.qualified())}/{pattern}")
            )
        )

    def visible_children(self) -> list[str]:
        """List the names of direct children, except those Spark treats as hidden. A missing directory has none."""
        statuses = self._store.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def touch(self) -> None:
        """Create or overwrite an empty marker file."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        """Overwrite the file with a short ``text``."""
        with closing(self._store.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._store.open(self._path)) as stream:
            return stream.readAllBytes().decode()


def arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to a PyArrow file system URI, which tasks use to access individual files."""
    return quote(
        re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)), safe="/:@"
    )


def literal_glob(path: str) -> str:
    """Escape ``path`` for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism to one task per core for readers opened in this context.

    By default Spark launches one task per path, and each task's result is far larger than the file status it returns.
    """
    with _listing_lock:
        original_value = spark.conf.get(LISTING_TASKS_SETTING)
        spark.conf.set(
            LISTING_TASKS_SETTING,
            min(int(original_value), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(LISTING_TASKS_SETTING, original_value)


def read_parquet_if_present(
    spark: SparkSession,
    columns: schemas.Columns,
    table_path: str,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet table, or only the subdirectories in ``partitions``. Missing paths are treated as empty."""
    paths = (
        [table_path]
        if partitions is None
        else [f"{table_path}/{partition}" for partition in partitions]
    )
    existing_paths = [
        literal_glob(path) for path in paths if StoragePath(spark, path).exists()
    ]
    if not existing_paths:
        return create_empty_df(spark, columns)
    df = (
        spark.read.schema(schemas.to_ddl(columns))
        .option("basePath", table_path)
        .parquet(*existing_paths)
    )
    return df.select(*map(schemas.quoted, columns))


def overwrite_written_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` to Parquet with dynamic partition overwrite, leaving other partitions unchanged."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def create_empty_df(spark: SparkSession, columns: schemas.Columns) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS {schemas.quoted(name)}"
        for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {nulls} LIMIT 0")
