"""The staging folder, which holds joined batches until they are archived."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tunemill.functions.parsing import TIMESTAMP_FORMAT, format_as_strings
from tunemill.sources.catalog import register_table, table_name_for
from tunemill.sources.csv_records import DIALECT
from tunemill.sources.filesystem import StoragePath, literal_glob, create_empty_df
from tunemill.sources.workspace import Workspace

# Name prefix of batches staged by a pipeline run. All other batches were added manually.
RUN_BATCH_PREFIX = "processed_data_"

# Staged files use the landing format.
STAGED_CSV = {
    **DIALECT,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "timeZone": "UTC",
}

# Multiline CSV files cannot be split across tasks, so limit each file to roughly 100 MB.
RECORDS_PER_FILE = 500_000

_FOLDER_PREFIX = "batch_file="
_FOLDER_OF_EMPTY_NAME = f"{_FOLDER_PREFIX}__HIVE_DEFAULT_PARTITION__"


def staged_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer configured for the staging format."""
    return rows.write.format("csv").options(
        **STAGED_CSV,
        timestampFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=RECORDS_PER_FILE,
    )


class StagingArea:
    """Manages named batches: ``batch_file=<name>`` folders written by Spark, or single files added manually."""

    def __init__(self, workspace: Workspace, path: str):
        self.spark = workspace.spark
        self.path = path
        self._workspace = workspace
        self._parsed: dict[str, DataFrame] = {}

    def batches(self) -> dict[str, str]:
        """Return the location of each staged batch by name, skipping folders with no committed files."""
        entries = StoragePath(self.spark, self.path).visible_children()
        locations = {_batch_name(entry): f"{self.path}/{entry}" for entry in entries}
        return {
            name: location
            for name, location in locations.items()
            if self._is_staged(location)
        }

    def folder_of(self, name: str) -> str:
        """Return the folder that :meth:`stage` writes the batch ``name`` to."""
        return f"{self.path}/{_FOLDER_PREFIX}{quote(name, safe='')}"

    def is_complete(self, name: str) -> bool:
        """Return whether :meth:`stage` finished writing the batch ``name`` and it has not been purged since."""
        return (
            name in self.batches()
            and StoragePath(self.spark, f"{self.folder_of(name)}/_SUCCESS").exists()
        )

    def stage(self, rows: DataFrame, name: str, as_parquet: bool = False) -> None:
        """Write ``rows`` as one batch, overwriting any earlier attempt with the same name."""
        writer = rows.write.format("parquet") if as_parquet else staged_csv_writer(rows)
        writer.mode("overwrite").save(self.folder_of(name))
        self._workspace.record_written(self.folder_of(name))
        self._parsed.pop(self.folder_of(name), None)

    def load(self, rows: DataFrame) -> None:
        """Initialize a new staging folder with one batch per ``batch_file`` value in ``rows``."""
        staged_csv_writer(rows).partitionBy("batch_file").save(self.path)

    def register(self, name: str) -> str:
        """Register a run's batch as a catalog table with its files' columns, and return the table name."""
        folder = StoragePath(self.spark, self.folder_of(name)).qualified()
        table_name, (file_format, options) = table_name_for(
            name, folder
        ), self._format_of(folder)
        register_table(self.spark, table_name, folder, file_format, **options)
        return table_name

    def parse_once(self, name: str, table_name: str) -> DataFrame:
        """Read the batch registered as ``table_name``. CSV is materialized so :meth:`read` need not parse it again."""
        folder = self.folder_of(name)
        df = self.spark.table(table_name)
        if self._format_of(folder)[0] == "csv":
            df = self._parsed[folder] = self._workspace.materialize(df)
        return df

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the batches in ``names`` (default: all) with every column as a string, adding ``batch_file``."""
        return self._union(names, schema=None)

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return the row count of each non-empty batch in a ``rows`` column."""
        return (
            self._union(names, schema="first_field string")
            .groupBy("batch_file")
            .agg(F.count("*").alias("rows"))
        )

    def purge(self, names: Iterable[str]) -> list[str]:
        """Remove batches from staging and return the locations of those that were only soft-deleted.

        Batches written by this run are physically deleted. The library never deletes files it did not
        create, so other batches get a tombstone marker that hides them from later reads.
        """
        locations, soft_deleted = self.batches(), []
        for location in (locations[name] for name in names):
            if self._workspace.owns(location):
                self._workspace.remove(location)
            else:
                self._retirement_marker(location).touch()
                soft_deleted.append(location)
        return soft_deleted

    def _is_staged(self, location: str) -> bool:
        batch_path = StoragePath(self.spark, location)
        marker = self._retirement_marker(location)
        # Restaging a folder removes its tombstone marker. A restaged file is newer than its marker.
        is_deleted = marker.exists() and (
            batch_path.is_folder() or marker.modified_at() >= batch_path.modified_at()
        )
        return not is_deleted and (batch_path.is_file() or batch_path.holds("[!_.]*"))

    def _retirement_marker(self, location: str) -> StoragePath:
        parent, _, entry = location.rpartition("/")
        is_folder = StoragePath(self.spark, location).is_folder()
        return StoragePath(
            self.spark,
            f"{location}/_RETIRED" if is_folder else f"{parent}/_RETIRED.{entry}",
        )

    def _union(self, names: Iterable[str] | None, schema: str | None) -> DataFrame:
        locations = self.batches()
        empty_df = create_empty_df(self.spark, {"batch_file": "string"})
        batch_dfs = (
            self._scan(locations[name], schema).withColumn("batch_file", F.lit(name))
            for name in (locations if names is None else names)
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            batch_dfs,
            empty_df,
        )

    def _format_of(self, location: str) -> tuple[str, dict[str, str]]:
        batch_path = StoragePath(self.spark, location)
        if batch_path.holds("*.parquet") or (
            batch_path.is_file() and location.endswith(".parquet")
        ):
            return "parquet", {}
        if batch_path.is_folder():
            return "csv", STAGED_CSV
        # Manually added files may use LF or CRLF, which Spark detects when lineSep is unset.
        return "csv", {
            option: value for option, value in STAGED_CSV.items() if option != "lineSep"
        }

    def _scan(self, location: str, schema: str | None) -> DataFrame:
        if location in self._parsed:
            return self._parsed[location]
        file_format, options = self._format_of(location)
        return format_as_strings(
            self.spark.read.load(literal_glob(location), file_format, schema, **options)
        )


def _batch_name(entry: str) -> str:
    if not entry.startswith(_FOLDER_PREFIX):
        return entry
    return (
        ""
        if entry == _FOLDER_OF_EMPTY_NAME
        else unquote(entry.removeprefix(_FOLDER_PREFIX))
    )
