"""Dry runs of the daily ETL job.

Each dry run restores the landing, staging, archive and serving snapshots into an isolated workspace
and runs the real job there. They preview the serving output and show that restarts, successive
runs and concurrent runs are safe, without touching production directories.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.concurrency import run_concurrently
from tunemill.jobs.daily_etl import Locations, Step, run_daily_etl
from tunemill.jobs.ingest import SNAPSHOT_RUN_TIME
from tunemill.jobs.kpi_job import restored_serving_table
from tunemill.jobs.retention import restored_batches
from tunemill.sources.landing import LandingArea, restored_landing_area
from tunemill.sources.serving import ServingTable
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

SUCCESSIVE_RUN_TIMES = (
    datetime(2025, 3, 17, tzinfo=timezone.utc),
    datetime(2025, 3, 31, tzinfo=timezone.utc),
    SNAPSHOT_RUN_TIME,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a dry run."""


def stop_after(last_step: Step) -> Callable[[Step], None]:
    """Return an ``after_step`` hook that aborts the run once ``last_step`` completes."""

    def hook(step: Step) -> None:
        if step is last_step:
            raise SimulatedCrash(step.value)

    return hook


def daily_etl_run(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_RUN_TIME
) -> DataFrame:
    """Run the job once on the landing snapshot and return the serving table."""
    workspace = Workspace(spark, "daily-etl")
    serving = _restore_state(workspace, data_dir)
    run_daily_etl(spark, Locations.below(workspace.root), run_time, workspace=workspace)
    return serving.read()


def daily_etl_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_RUN_TIME
) -> DataFrame:
    """Return the serving table after two crashes and a final retry, with leftover batches from failed runs present.

    The attempts share only their arguments and persisted state. The second reuses the staged batch, and the third
    replaces it.
    """
    workspace = Workspace(spark, "daily-etl")
    serving = _restore_state(workspace, data_dir, restored_batches)
    run_attempt = partial(
        run_daily_etl, spark, Locations.below(workspace.root), run_time
    )
    with suppress(SimulatedCrash):
        run_attempt(after_step=stop_after(Step.STAGED))
    with suppress(SimulatedCrash):
        run_attempt(resume=True, after_step=stop_after(Step.SERVED))
    run_attempt()
    return serving.read()


def daily_etl_successive_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = SUCCESSIVE_RUN_TIMES,
) -> DataFrame:
    """Return a snapshot of the initially empty serving table after each run, numbered by ``run_no``.

    Each run reads the files that landed before its run time, except the last, which reads all files.
    """
    workspace = Workspace(spark, "daily-etl")
    locations = Locations.below(workspace.root)
    landing = LandingArea(spark, locations.landing)
    serving = ServingTable(spark, locations.serving)
    pending_df = read_table(spark, data_dir, "landing_files")
    snapshots = []
    for run_no, run_time in enumerate(run_times, start=1):
        has_landed = F.lit(run_no == len(run_times)) | (F.col("landed_at") < run_time)
        landing.restore(pending_df.filter(has_landed))
        pending_df = pending_df.filter(~has_landed)
        run_daily_etl(spark, locations, run_time, workspace=workspace)
        snapshots.append(
            workspace.materialize(
                serving.read().select(F.lit(run_no).alias("run_no"), "*")
            )
        )
    return reduce(DataFrame.union, snapshots)


def overlapping_daily_runs(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[str] = ("v1", "v2"),
    run_time: datetime = SNAPSHOT_RUN_TIME,
) -> DataFrame:
    """Run ``jobs`` concurrently on shared landing, staging and archive directories and return their serving tables.

    Each result matches a standalone run: no job counts, archives or purges another job's batch.
    """
    workspace = Workspace(spark, "daily-etl")
    restored_landing_area(workspace, data_dir)

    def run_job(job: str) -> DataFrame:
        serving = restored_serving_table(workspace, data_dir, f"serving_{job}")
        locations = replace(
            Locations.below(workspace.root), serving=workspace.path(f"serving_{job}")
        )
        run_daily_etl(spark, locations, run_time, job=job, workspace=workspace)
        return serving.read().select(F.lit(job).alias("job"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(run_job, job) for job in jobs)),
    )


def _restore_state(
    workspace: Workspace,
    data_dir: str,
    *extra_steps: Callable[[Workspace, str], object],
) -> ServingTable:
    steps = (restored_serving_table, restored_landing_area, *extra_steps)
    return run_concurrently(
        workspace.spark, *(partial(step, workspace, data_dir) for step in steps)
    )[0]
