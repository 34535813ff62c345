"""The landing area, where the play, user and song feeds deliver CSV files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.parsing import parse_columns
from tunemill.sources.csv_files import (
    CSV_SUFFIX,
    CsvFiles,
    CsvSource,
    inspect_csv,
    explode_lines,
)
from tunemill.sources.file_tasks import list_files, read_files, write_files
from tunemill.sources.filesystem import StoragePath
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

INGESTION_FOLDER = "ingestion_folder"

# Files up to this size are read whole, many per task. Larger files use Spark's readers, which can split them.
SMALL_FILE_BYTES = 2**20

# Reserved for metadata columns that the jobs add. Undeclared columns with these names must be renamed.
_RESERVED_NAMES = ("", "file_uri", "batch_file", "batch_id")

# Path patterns that make Spark skip a file or fail to open it, mapped to the percent-encoding used for its copy.
_PATH_ESCAPES = {"/_": "/%5F", "/.": "/%2E", "._COPYING_": "%2E_COPYING_", ":": "%3A"}


class LandingArea:
    """Files at any depth below ``<root>/ingestion_folder/<feed>/``. They are only ever read.

    The :meth:`manifest` decides what is input. Small files are read once, into a table of lines in the run's
    workspace. Of the others, those that Spark would skip or cannot open under their own names are read from copies.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root).qualified().rstrip("/")
        self._copies = f"readable-{uuid.uuid4().hex}"

    def manifest(self, workspace: Workspace, *feeds: str) -> DataFrame:
        """List the files of ``feeds`` (default: all landed files) with their feed, size and ``is_input`` flag."""
        path = F.col("file_path")
        folder = F.regexp_extract(path, f"^{INGESTION_FOLDER}/([^/]*)/", 1)
        is_known_feed = folder.isin(*schemas.FEED_SCHEMAS)
        folders = [f"{INGESTION_FOLDER}/{feed}" for feed in feeds] or [INGESTION_FOLDER]
        return list_files(workspace, self.root, folders).select(
            path,
            F.when(is_known_feed, folder).alias("feed"),
            "size_bytes",
            (is_known_feed & path.endswith(CSV_SUFFIX)).alias("is_input"),
        )

    def inspect(self, workspace: Workspace, *feeds: str) -> dict[str, CsvFiles]:
        """Inspect all input files of ``feeds`` (default: all feeds) and return them by feed."""
        feeds = feeds or tuple(schemas.FEED_SCHEMAS)
        return self.inspect_listed(
            workspace, self.manifest(workspace, *feeds).filter("is_input"), *feeds
        )

    def inspect_listed(
        self, workspace: Workspace, files: DataFrame, *feeds: str
    ) -> dict[str, CsvFiles]:
        """Inspect the input ``files`` (manifest rows) of ``feeds``. Only large files' paths reach the driver."""
        contents_df = read_files(
            files.select("file_path", "feed"), self.root, SMALL_FILE_BYTES
        )
        uri = F.replace(
            F.concat(F.lit(f"{self.root}/"), "file_path"), F.lit("%"), F.lit("%25")
        )
        is_loaded = F.col("line").isNotNull()
        lines_df, metrics = workspace.materialize_measured(
            explode_lines(contents_df.withColumn("file_uri", uri)),
            unread=F.count_if(~is_loaded),
        )
        paths = (
            self._readable_paths(workspace, lines_df.filter(~is_loaded), feeds)
            if metrics["unread"]
            else {}
        )
        loaded_df = lines_df.filter(is_loaded)
        sources = {
            feed: CsvSource(
                paths.get(feed, []), loaded_df.filter(F.col("feed") == feed)
            )
            for feed in feeds
        }
        return inspect_csv(workspace, sources)

    def file_path(self) -> Column:
        """Derive a file's path relative to the root from the ``file_uri`` of the file or its copy."""
        return F.coalesce(self._path_of_copy(), self._path_of_original()).alias(
            "file_path"
        )

    def restore(self, snapshot_df: DataFrame) -> None:
        """Write a snapshot's ``content`` back to each ``file_path``. Paths that end in a slash become folders."""
        write_files(snapshot_df.select("file_path", "content"), self.root)

    def copy_files(
        self, files: DataFrame, destination: str, new_path: Column | None = None
    ) -> None:
        """Copy each ``file_path`` byte for byte to the same relative path, or ``new_path``, under ``destination``."""
        path = F.col("file_path")
        copies_df = files.select(
            path.alias("source_path"),
            (path if new_path is None else new_path).alias("file_path"),
        )
        repartitioned_df = copies_df.repartition(
            self.spark.sparkContext.defaultParallelism, "source_path"
        )
        write_files(
            repartitioned_df,
            StoragePath(self.spark, destination).qualified(),
            copy_from=self.root,
        )

    def _readable_paths(
        self, workspace: Workspace, files: DataFrame, feeds: Sequence[str]
    ) -> dict[str, list[str]]:
        """Return Spark-readable paths for ``files`` by feed, copying any file whose path needs escaping."""
        needs_escaping = _needs_escaping(F.col("file_path"))
        file_rows = files.select(
            "feed", "file_path", needs_escaping.alias("is_awkward")
        ).collect()
        copy_dir = workspace.path(f"{uuid.uuid4().hex}/{self._copies}")
        encoded_path = F.col("file_path")
        if any(row.is_awkward for row in file_rows):
            for pattern, replacement in {"%": "%25", **_PATH_ESCAPES}.items():
                encoded_path = F.replace(
                    encoded_path, F.lit(pattern), F.lit(replacement)
                )
            self.copy_files(files.filter(needs_escaping), copy_dir, encoded_path)
        return {
            feed: [
                f"{self.root}/{row.file_path}"
                for row in file_rows
                if row.feed == feed and not row.is_awkward
            ]
            + self._feed_folder(copy_dir, feed)
            for feed in feeds
        }

    def _feed_folder(self, root: str, feed: str) -> list[str]:
        folder = f"{root}/{INGESTION_FOLDER}/{feed}"
        return [folder] if StoragePath(self.spark, folder).is_folder() else []

    def _path_of_original(self) -> Column:
        return F.substr(_percent_decode(F.col("file_uri")), F.lit(len(self.root) + 2))

    def _path_of_copy(self) -> Column:
        uri = F.col("file_uri")
        marker = f"/{self._copies}/"
        return F.when(
            uri.contains(marker),
            _percent_decode(_percent_decode(F.substring_index(uri, marker, -1))),
        )


def restored_landing_area(workspace: Workspace, data_dir: str) -> LandingArea:
    """Restore the ``landing_files`` snapshot table to a landing area inside ``workspace``."""
    landing = LandingArea(workspace.spark, workspace.path("landing"))
    landing.restore(read_table(workspace.spark, data_dir, "landing_files"))
    return landing


def read_declared_columns(files: CsvFiles, schema: schemas.Columns) -> DataFrame:
    """Read ``file_uri`` and the typed columns in ``schema``. Missing or unparseable values become null."""
    return parse_columns(files.by_name({name: name for name in schema}), schema)


def read_with_extra_columns(
    files: CsvFiles, schema: schemas.Columns, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Read the typed columns in ``schema``, followed by the undeclared columns of all files as strings.

    Spark cannot store names that differ only in case, so ``User_ID`` alongside ``user_id`` becomes ``User_ID_extra``.
    """
    aliases = {name: name for name in schema}
    for name in files.column_names:
        used_names = {
            *_RESERVED_NAMES,
            *(existing.lower() for existing in aliases.values()),
        }
        alias = name
        while alias.lower() in used_names:
            alias += "_extra"
        aliases.setdefault(name, alias)
    return parse_columns(files.by_name(aliases, null_tokens).drop("file_uri"), schema)


def _needs_escaping(file_path: Column) -> Column:
    return file_path.rlike("|".join(map(re.escape, _PATH_ESCAPES)))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
