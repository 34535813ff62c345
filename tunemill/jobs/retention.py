"""Retention: archive staged batches and purge them from staging only once the archived copy is complete."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.concurrency import run_concurrently
from tunemill.functions.parsing import parse_columns
from tunemill.sources.archive import Archive
from tunemill.sources.staging import RUN_BATCH_PREFIX, StagingArea
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace, observe_metrics

log = logging.getLogger(__name__)


def archive_batches(
    staging: StagingArea, archive: Archive, batch_names: Iterable[str] | None = None
) -> dict[str, int]:
    """Archive the given staged batches (default: all) in one job and return the row counts observed while copying."""
    batch_names = list(staging.batches() if batch_names is None else batch_names)
    staged_df = staging.read(batch_names)
    if staged_df.columns == ["batch_file"]:
        return dict.fromkeys(batch_names, 0)
    staged_df, get_metrics = observe_metrics(
        staged_df,
        {
            "counts": F.array(
                *(F.count_if(F.col("batch_file") == name) for name in batch_names)
            )
        },
    )
    archive.store(staged_df)
    return dict(zip(batch_names, get_metrics()["counts"]))


def purge_reconciled(
    staging: StagingArea, archive: Archive, staged_counts: Mapping[str, int]
) -> list[str]:
    """Purge only the run batches whose row count, read back from the archive, matches ``staged_counts``.

    Returns the locations that were retired rather than deleted; see :meth:`StagingArea.purge`.
    """
    candidates = [name for name in staged_counts if name.startswith(RUN_BATCH_PREFIX)]
    archived_counts = dict(archive.row_counts(candidates).collect())
    unreconciled = [
        name
        for name in candidates
        if archived_counts.get(name, 0) != staged_counts[name]
    ]
    for name in unreconciled:
        log.warning(
            "%s stays staged: its archived copy has a different number of rows", name
        )
    retired_locations = staging.purge(
        name for name in candidates if name not in unreconciled
    )
    for location in retired_locations:
        log.info("%s is archived and retired; its files can be deleted", location)
    return retired_locations


def move_to_archive(staging: StagingArea, archive: Archive) -> list[str]:
    """Archive all staged batches, then purge the reconciled run batches."""
    return purge_reconciled(staging, archive, archive_batches(staging, archive))


def restored_batches(
    workspace: Workspace, data_dir: str
) -> tuple[StagingArea, Archive]:
    """Restore the ``staged_plays`` and ``archived_plays`` snapshots as a staging area and an archive."""
    spark = workspace.spark
    staging = StagingArea(workspace, workspace.path("staging"))
    archive = Archive(spark, workspace.path("archive"))
    run_concurrently(
        spark,
        lambda: staging.load(read_table(spark, data_dir, "staged_plays")),
        lambda: archive.store(read_table(spark, data_dir, "archived_plays")),
    )
    return staging, archive


def archive_and_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the staging snapshot, purge the run batches, and summarize the batches in each location."""
    staging, archive = restored_batches(Workspace(spark, "retention"), data_dir)
    move_to_archive(staging, archive)
    archived_df = archive.read().withColumn("location", F.lit("archive"))
    combined_df = archived_df.unionByName(
        staging.read().withColumn("location", F.lit("staging")),
        allowMissingColumns=True,
    )
    typed_df = parse_columns(
        combined_df.select("location", "batch_file", "user_id", "duration_ms"),
        schemas.ENRICHED_PLAY_SCHEMA,
    )
    return typed_df.groupBy("location", "batch_file").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.sum("duration_ms").alias("total_duration_ms"),
    )


def purge_reconciled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge reconciled batches from the staging snapshot without archiving, and report the action for each batch."""
    workspace = Workspace(spark, "retention")
    staging, archive = restored_batches(workspace, data_dir)
    staged_counts_df = workspace.materialize(
        staging.row_counts().withColumnRenamed("rows", "staged_rows")
    )
    purge_reconciled(staging, archive, dict(staged_counts_df.collect()))
    archived_counts_df = archive.row_counts().withColumnRenamed("rows", "archived_rows")
    before_df = staged_counts_df.join(archived_counts_df, "batch_file", "full").fillna(
        0
    )
    remaining_count = F.coalesce("rows", F.lit(0))
    action = (
        F.when(F.col("staged_rows") == 0, "archive_only")
        .when(remaining_count == 0, "purged")
        .when(F.col("batch_file").startswith(RUN_BATCH_PREFIX), "kept_unreconciled")
        .otherwise("kept_other")
    )
    return before_df.join(staging.row_counts(), "batch_file", "left").select(
        *before_df.columns,
        action.alias("action"),
        remaining_count.alias("remaining_rows"),
    )
