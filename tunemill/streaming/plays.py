"""Append-only streaming jobs that ingest, enrich and deduplicate plays."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.times import DAY, time_bucket_index
from tunemill.operators.enrich import enrich
from tunemill.operators.joins import join_on
from tunemill.sources.batch_log import BatchLog, PartitionedLog
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.landing import read_declared_columns
from tunemill.sources.tables import read_table, read_tables
from tunemill.sources.workspace import Workspace
from tunemill.streaming.base import Dimension, LandingStream, StreamJob, current
from tunemill.streaming.replay import replay, replay_landing


class PlayIngest(LandingStream):
    """Ingests each play CSV file from the landing area ``inbox``, appending its records exactly once."""

    feeds = ("streams",)

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        self._plays = BatchLog(
            spark, f"{output}/plays", {"file_path": "string", **schemas.PLAY_SCHEMA}
        )

    def take_in(
        self, files: Mapping[str, CsvFiles], batch_id: int, scratch: Workspace
    ) -> None:
        plays = read_declared_columns(files["streams"], schemas.PLAY_SCHEMA)
        self._plays.write(
            plays.select(self.landing.file_path(), *schemas.PLAY_SCHEMA), batch_id
        )

    def read(self) -> DataFrame:
        return self._plays.read()


class PlayEnrichment(StreamJob):
    """Appends incoming plays enriched with listener and song attributes."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        listeners: Dimension,
        songs: Dimension,
    ):
        super().__init__(spark, inbox, output)
        self._dimensions = (listeners, songs)
        self._enriched = BatchLog(
            spark, f"{output}/enriched_plays", schemas.ENRICHED_PLAY_SCHEMA
        )

    def source(self) -> DataFrame:
        return super().source().select(*schemas.PLAY_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._enriched.write(enrich(batch, *map(current, self._dimensions)), batch_id)

    def read(self) -> DataFrame:
        return self._enriched.read()


class DistinctPlays(StreamJob):
    """Deduplicates plays across batches, regardless of how late a duplicate arrives.

    Batches are anti-joined against the output table because the full history would not fit in a state store.
    The table is partitioned into event-time intervals of length ``span``, and a batch reads only the partitions
    it affects. Use a shorter ``span`` for higher volumes; it must not change once the table exists.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, span: timedelta = 7 * DAY
    ):
        super().__init__(spark, inbox, output)
        self._span = F.coalesce(
            time_bucket_index("listen_time", span).cast("string"), F.lit("untimed")
        )
        schema = {**schemas.PLAY_SCHEMA, "first_landed_at": "timestamp"}
        self._seen = PartitionedLog(
            spark, f"{output}/distinct_plays", schema, span=self._span
        )

    def source(self) -> DataFrame:
        return super().source().select(*schemas.PLAY_SCHEMA, "landed_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = list(schemas.PLAY_SCHEMA)
        affected_partitions = batch.agg(F.collect_set(self._span)).first()[0]
        existing_plays = self._seen.read_part(
            affected_partitions, range(batch_id)
        ).select(dedup_keys)
        incoming_plays = batch.groupBy(dedup_keys).agg(
            F.min("landed_at").alias("first_landed_at")
        )
        self._seen.write(
            join_on(incoming_plays, existing_plays, dedup_keys, "anti", null_safe=True),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._seen.read()


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing snapshot through :class:`PlayIngest` and return the ingested plays."""
    return replay_landing(PlayIngest, spark, data_dir, PlayIngest.feeds)


def stream_enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`PlayEnrichment`. The result matches the batch enrichment."""
    listeners, songs = read_tables(spark, data_dir, "listeners", "songs")
    job_factory = partial(PlayEnrichment, listeners=listeners, songs=songs)
    return replay(job_factory, {"plays": read_table(spark, data_dir, "plays")})


def stream_distinct_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`DistinctPlays` and return each distinct play with its earliest arrival time."""
    return replay(DistinctPlays, {"plays": read_table(spark, data_dir, "plays")})
