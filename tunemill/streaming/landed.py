"""Incremental streaming job from landing CSV files to the KPI serving table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tunemill import schemas
from tunemill.jobs.kpi_job import restored_serving_table
from tunemill.operators.kpis import SIGNUP_DAY, genre_kpis
from tunemill.sources.catalog import check_columns
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.filesystem import StoragePath
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.landing import read_declared_columns
from tunemill.sources.serving import ServingTable, to_serving_items
from tunemill.sources.workspace import Workspace
from tunemill.streaming.base import LandingStream
from tunemill.streaming.incremental_join import IncrementalJoin
from tunemill.streaming.replay import RehearsedStop, replay_landing

log = logging.getLogger(__name__)


class LandingToServing(LandingStream):
    """Incrementally updates ``serving`` to match a daily batch run over the landing area ``inbox``.

    Each file is parsed once. Late-arriving users and songs are still joined to earlier plays, and only the days
    affected by a batch are republished. Publishing is deferred until every feed has a file and every required column
    has appeared in at least one header; the backlog is then published in a single batch.

    ``layout_options`` is passed to :class:`IncrementalJoin`.
    """

    feeds = tuple(schemas.FEED_SCHEMAS)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        serving: ServingTable,
        **layout_options: int,
    ):
        super().__init__(spark, inbox, output)
        self._serving = serving
        self._joined = IncrementalJoin(spark, output, **layout_options)

    def take_in(
        self, files: Mapping[str, CsvFiles], batch_id: int, scratch: Workspace
    ) -> None:
        feed_dfs = (
            read_declared_columns(files[feed], schema).drop("file_uri")
            for feed, schema in schemas.FEED_SCHEMAS.items()
        )
        affected_days = self._joined.add(*scratch.materialize_all(*feed_dfs), batch_id)

        previously_missing = self._awaited(batch_id - 1)
        received = [
            f"{feed}/" for feed, feed_files in files.items() if feed_files.exist()
        ]
        received += [
            name for feed_files in files.values() for name in feed_files.column_names
        ]
        check = check_columns(received, required=previously_missing)
        self._note(batch_id).write_text(" ".join(check.missing))
        if not check.passed:
            log.warning("Serving waits for: %s", ", ".join(check.missing))
            return
        aggregates = self._joined.tallies(None if previously_missing else affected_days)
        self._serving.publish(
            to_serving_items(genre_kpis(aggregates, SIGNUP_DAY)), batch_id
        )

    def read(self) -> DataFrame:
        return self._serving.read()

    def _awaited(self, batch_id: int) -> list[str]:
        """Return the feeds (marked with a trailing slash) and required columns still missing after a batch."""
        if batch_id < 0:
            return [*(f"{feed}/" for feed in self.feeds), *schemas.REQUIRED_COLUMNS]
        return self._note(batch_id).read_text().split()

    def _note(self, batch_id: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.output}/awaited/{batch_id}")


def stream_landing_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing snapshot through :class:`LandingToServing` into the serving snapshot and return the result.

    To exercise recovery, the job crashes during its first serving write, leaving the replaced month partitions
    nearly empty, and is then restarted.
    """
    workspace = Workspace(spark, "landing-to-serving")
    has_crashed = Event()

    class CrashOnceTable(KeyedTable):
        def swap_in(self, partitioned_df: DataFrame) -> None:
            super().swap_in(
                partitioned_df
                if has_crashed.is_set()
                else partitioned_df.dropDuplicates(["month"])
            )
            if not has_crashed.is_set():
                has_crashed.set()
                raise RehearsedStop

    restored_serving_table(workspace, data_dir)
    job_factory = partial(
        LandingToServing,
        serving=ServingTable(spark, workspace.path("serving"), CrashOnceTable),
    )
    return replay_landing(job_factory, spark, data_dir, LandingToServing.feeds)
