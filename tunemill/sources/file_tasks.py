"""List, read, write and copy files on executors, including files whose names Spark's sources skip or reject."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.sources.filesystem import arrow_uri
from tunemill.sources.workspace import Workspace

# Directory levels listed per Spark job. Deeper trees need additional jobs.
LEVELS_PER_JOB = 3

_ENTRIES_PER_BATCH = 10_000
_FILES_PER_TASK = 2000
_FILES_PER_BATCH = 32


def list_files(
    workspace: Workspace, root: str, directories: Sequence[str]
) -> DataFrame:
    """Recursively list the files in ``directories`` as ``file_path`` (relative to ``root``) and ``size_bytes``.

    The traversal is breadth-first, with each level's directories repartitioned across all tasks. Directories are
    represented as rows with a null size. A missing directory is treated as empty.
    """
    spark, uri = workspace.spark, arrow_uri(root)

    def expand_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for directory in (
                batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                listing = filesystem.get_file_info(
                    fs.FileSelector(f"{base}/{directory}", allow_not_found=True)
                )
                valid_entries = (
                    entry
                    for entry in listing
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                )
                for entries in batched(valid_entries, _ENTRIES_PER_BATCH):
                    columns = [
                        [entry.path[len(base) + 1 :] for entry in entries],
                        [entry.size for entry in entries],
                    ]
                    yield pa.record_batch(columns, schema=batch.schema)

    is_directory = F.col("size_bytes").isNull()
    num_tasks = spark.sparkContext.defaultParallelism
    entries_df = spark.range(len(directories), numPartitions=len(directories)).select(
        F.lit(list(directories))[F.col("id")].alias("file_path"),
        F.lit(None).cast("bigint").alias("size_bytes"),
    )
    file_dfs = []
    while True:
        for level in range(LEVELS_PER_JOB):
            partitioned_df = (
                entries_df.repartition(num_tasks, "file_path")
                if level or file_dfs
                else entries_df
            )
            entries_df = partitioned_df.mapInArrow(
                expand_directories, "file_path string, size_bytes bigint"
            )
        entries_df, metrics = workspace.materialize_measured(
            entries_df, folders=F.count_if(is_directory)
        )
        file_dfs.append(entries_df.filter(~is_directory))
        if not metrics["folders"]:
            return reduce(DataFrame.union, file_dfs)
        entries_df = entries_df.filter(is_directory)


def read_files(df: DataFrame, root: str, max_bytes: int) -> DataFrame:
    """Add the binary ``content`` of each ``file_path`` under ``root``, or null if the file exceeds ``max_bytes``."""
    uri = arrow_uri(root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)

        def read_content(path: str) -> bytes | None:
            with filesystem.open_input_file(f"{base}/{path}") as file:
                return file.read() if file.size() <= max_bytes else None

        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                blobs = [read_content(path) for path in chunk["file_path"].to_pylist()]
                yield pa.record_batch(
                    [*chunk.columns, pa.array(blobs, pa.binary())],
                    [*chunk.schema.names, "content"],
                )

    num_files = df.count()
    num_tasks = max(
        1,
        min(num_files, df.sparkSession.sparkContext.defaultParallelism),
        ceil(num_files / _FILES_PER_TASK),
    )
    schema = df.withColumn("content", F.lit(None).cast("binary")).schema
    return df.repartition(num_tasks, "file_path").mapInArrow(read_partition, schema)


def write_files(df: DataFrame, root: str, copy_from: str | None = None) -> None:
    """Write each ``file_path`` under ``root`` from its ``content``, or from its ``source_path`` under ``copy_from``."""
    target_uri = arrow_uri(root)
    source_uri = copy_from and arrow_uri(copy_from)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, target_base = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for row in batch.to_pylist():
                path = row["file_path"]
                if ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of the folder")
                target_fs.create_dir(f"{target_base}/{path}".rpartition("/")[0])
                if path.endswith("/"):
                    continue
                with target_fs.open_output_stream(
                    f"{target_base}/{path}", compression=None
                ) as target:
                    if source_uri is None:
                        target.write(row["content"].encode())
                    else:
                        source_fs, source_base = fs.FileSystem.from_uri(source_uri)
                        with source_fs.open_input_stream(
                            f"{source_base}/{row['source_path']}", None
                        ) as source:
                            target.upload(source)
        return iter(())

    df.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()
