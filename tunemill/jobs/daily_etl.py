"""Daily ETL job that ingests landed CSV files, publishes KPIs and archives the batch.

Every run recomputes the full history, so late-arriving plays and newly landed users or songs correct earlier days.
Every step is idempotent, so an interrupted run can be retried with the same run time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.jobs.ingest import (
    IngestOptions,
    batch_name,
    job_of_batch,
    stage_landed_files,
)
from tunemill.jobs.kpi_job import publish_kpis
from tunemill.jobs.retention import archive_batches, purge_reconciled
from tunemill.sources.archive import Archive
from tunemill.sources.catalog import check_columns, unregister_table
from tunemill.sources.landing import LandingArea
from tunemill.sources.serving import ServingTable
from tunemill.sources.staging import StagingArea
from tunemill.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Locations:
    """Storage directories used by a run."""

    landing: str
    staging: str
    archive: str
    serving: str

    @classmethod
    def below(cls, root: str) -> Locations:
        """Return all four locations as subdirectories of ``root``."""
        return cls(
            f"{root}/landing", f"{root}/staging", f"{root}/archive", f"{root}/serving"
        )


class Status(str, Enum):
    """Final status of a run."""

    NO_FILES = "no_files"
    VALIDATION_FAILED = "validation_failed"
    SUCCEEDED = "succeeded"


class Step(str, Enum):
    """Pipeline steps that write to storage."""

    STAGED = "staged"
    SERVED = "served"
    ARCHIVED = "archived"


@dataclass(frozen=True)
class RunResult:
    """A run's status, any missing required columns, and the batches whose files can now be deleted."""

    status: Status
    missing_columns: tuple[str, ...] = ()
    retired_batches: tuple[str, ...] = ()


def run_daily_etl(
    spark: SparkSession,
    locations: Locations,
    run_time: datetime,
    *,
    options: IngestOptions = IngestOptions(),
    job: str | None = None,
    resume: bool = False,
    workspace: Workspace | None = None,
    after_step: Callable[[Step], None] = lambda step: None,
) -> RunResult:
    """Stage and validate a batch, publish its KPIs, then archive it and purge staging.

    KPIs are computed from this run's batch only, so batches left by failed runs are never counted; they are
    archived along with it. If validation fails, the batch stays staged and registered.

    Jobs that share directories and may run concurrently each pass a ``job`` name, and only process batches tagged
    with it. The ``after_step`` callback is called after each :class:`Step`, and can abort the run by raising.

    To retry, call again with the same arguments. A retry restages its batch and deletes it at the end. With
    ``resume`` it reuses a batch fully staged by an earlier attempt, which is faster. Because this run did not write
    that batch, it only retires the batch instead of deleting it.
    """
    workspace = workspace or Workspace(spark, "daily-etl")
    staging = StagingArea(workspace, locations.staging)
    archive = Archive(spark, locations.archive)
    batch = batch_name(run_time, job)

    if resume and staging.is_complete(batch):
        log.info("Reusing %s", batch)
    elif not stage_landed_files(
        LandingArea(spark, locations.landing), staging, batch, workspace, options
    ):
        return RunResult(Status.NO_FILES)
    after_step(Step.STAGED)

    table = staging.register(batch)
    validation = check_columns(spark.table(table).columns)
    if not validation.passed:
        log.warning("%s: %s", table, validation.message)
        return RunResult(Status.VALIDATION_FAILED, missing_columns=validation.missing)

    publish_kpis(
        staging.parse_once(batch, table),
        ServingTable(spark, locations.serving),
        run_time,
    )
    log.info("Served the KPIs of %s", batch)
    after_step(Step.SERVED)

    job_batches = [name for name in staging.batches() if job_of_batch(name) == job]
    staged_row_counts = archive_batches(staging, archive, job_batches)
    log.info("Archived %s", ", ".join(job_batches))
    after_step(Step.ARCHIVED)

    unregister_table(spark, table)
    return RunResult(
        Status.SUCCEEDED,
        retired_batches=tuple(purge_reconciled(staging, archive, staged_row_counts)),
    )


def stored_row_counts(workspace: Workspace, locations: Locations) -> DataFrame:
    """Return a single row with the row counts of staging, the archive and the serving table."""
    spark = workspace.spark
    counts = {
        "staged_rows": StagingArea(workspace, locations.staging)
        .row_counts()
        .agg(F.sum("rows")),
        "archived_rows": Archive(spark, locations.archive)
        .row_counts()
        .agg(F.sum("rows")),
        "served_rows": ServingTable(spark, locations.serving).read().agg(F.count("*")),
    }
    return spark.range(1).select(
        *(
            F.coalesce(count.scalar(), F.lit(0)).alias(name)
            for name, count in counts.items()
        )
    )
