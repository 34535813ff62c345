"""Base classes for streaming jobs, each with a source, a checkpoint and an idempotent batch handler.

No job sets a watermark. Plays can arrive days late and must still be counted, so state is kept in stored
tables, or in Spark's state store when there is only one state row per result.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunemill import schemas
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.filesystem import (
    StoragePath,
    literal_glob,
    read_parquet_if_present,
)
from tunemill.sources.landing import LandingArea
from tunemill.sources.workspace import Workspace

# By default Spark ignores files a week older than the newest it has seen, which could skip copied late deliveries.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Micro-batch size limits for processing a backlog: bytes of Parquet, or number of landed files.
MAX_BYTES_PER_BATCH = 64 * 2**30
MAX_FILES_PER_BATCH = 10_000

# A static DataFrame, or a function that reloads the dimension for every batch.
Dimension = DataFrame | Callable[[], DataFrame]

_LANDED_FILE_SCHEMA = {"file_path": "string", "feed": "string"}


def current(dimension: Dimension) -> DataFrame:
    """Resolve a dimension to its current DataFrame."""
    return dimension if isinstance(dimension, DataFrame) else dimension()


def read_arrivals(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files from ``<inbox>/<table>`` using the table's declared schema."""
    return _read_parquet_stream(
        spark,
        f"{inbox}/{table}",
        schemas.TABLE_SCHEMAS[table],
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH,
    )


class StreamJob(ABC):
    """A streaming job that watches the ``inbox`` folder and stores its tables and checkpoint under ``output``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        self.spark = spark
        self.inbox = inbox
        self.output = output

    def source(self) -> DataFrame:
        """Return the source stream. Defaults to the incoming plays."""
        return read_arrivals(self.spark, self.inbox, "plays")

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark replays the batch after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results that the job has published so far."""

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint, for example with ``processingTime="5 minutes"``."""
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def run_every(self, interval: timedelta) -> None:
        """Process new data every ``interval`` until the job fails or is stopped."""
        self.start(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        ).awaitTermination()


class LandingStream(StreamJob):
    """A job that ingests each CSV file of ``feeds`` from the landing area ``inbox`` exactly once.

    Spark's file source skips hidden files and cannot align differing headers. Instead, new files in the landing
    area's manifest are appended to a log of discovered files, and the stream reads from that log.
    """

    feeds: tuple[str, ...]

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self.landing = LandingArea(spark, inbox)
        self._announced = f"{output}/landed_files"

    @abstractmethod
    def take_in(
        self, files_by_feed: Mapping[str, CsvFiles], batch_id: int, workspace: Workspace
    ) -> None:
        """Ingest one batch of new files. A replayed batch contains the same files."""

    def source(self) -> DataFrame:
        return _read_parquet_stream(
            self.spark, self._announced, _LANDED_FILE_SCHEMA, maxFilesPerTrigger=1
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(self.spark, "landed-batch") as workspace:
            self.take_in(
                self.landing.inspect_listed(workspace, batch_df, *self.feeds),
                batch_id,
                workspace,
            )

    def catch_up(self) -> None:
        with Workspace(self.spark, "landed-files") as workspace:
            inputs_df = (
                self.landing.manifest(workspace, *self.feeds)
                .filter("is_input")
                .select(*_LANDED_FILE_SCHEMA)
            )
            seen_df = read_parquet_if_present(
                self.spark, _LANDED_FILE_SCHEMA, self._announced
            )
            # Use a sort-merge join: a broadcast would collect the entire file log on the driver on every call.
            unseen_df = inputs_df.join(seen_df.hint("merge"), "file_path", "anti")
            new_files_df, metrics = workspace.materialize_measured(
                unseen_df, files=F.count("*")
            )
            if metrics["files"]:
                log_df = new_files_df.repartition(
                    ceil(metrics["files"] / MAX_FILES_PER_BATCH)
                )
                log_df.write.option("maxRecordsPerFile", MAX_FILES_PER_BATCH).mode(
                    "append"
                ).parquet(self._announced)
        super().catch_up()

    def run_every(self, interval: timedelta) -> None:
        while True:
            self.catch_up()
            time.sleep(interval.total_seconds())


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: schemas.Columns, **rate_limits: int
) -> DataFrame:
    StoragePath(spark, folder).make_folder()
    reader = spark.readStream.schema(schemas.to_ddl(schema)).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, **rate_limits
    )
    return reader.parquet(literal_glob(folder))
