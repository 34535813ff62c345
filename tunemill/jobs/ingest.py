"""Ingestion: join the landed feeds, stage them as one batch, register it as a table and validate its schema."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.parsing import parse_columns
from tunemill.operators.enrich import enrich
from tunemill.sources.catalog import check_columns, register_table, table_name_for
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.landing import (
    LandingArea,
    read_with_extra_columns,
    restored_landing_area,
)
from tunemill.sources.staging import (
    RUN_BATCH_PREFIX,
    STAGED_CSV,
    StagingArea,
    staged_csv_writer,
)
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Default run time for jobs that read the snapshot tables.
SNAPSHOT_RUN_TIME = datetime(2025, 4, 13, tzinfo=timezone.utc)


@dataclass(frozen=True)
class IngestOptions:
    """Overrides for the default landing and staging formats.

    ``null_tokens`` are read as null in addition to empty fields, for feeds that write ``NA`` or ``null``. There
    are none by default, as a song may be called "None". ``stage_as_parquet`` avoids reparsing the batch in
    downstream steps, and is recommended unless a consumer needs the staged CSV.
    """

    null_tokens: tuple[str, ...] = ()
    stage_as_parquet: bool = False


def batch_id(run_time: datetime) -> str:
    """Format the run time as ``yyyyMMddHHmmss`` in UTC. Naive datetimes are treated as UTC."""
    return (
        run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    ).strftime("%Y%m%d%H%M%S")


def batch_name(run_time: datetime, job: str | None = None) -> str:
    """Build the batch name for a run. Jobs that share a staging directory each add their name as a suffix."""
    if job is not None and not re.fullmatch("[a-z0-9_]+", job):
        raise ValueError(
            f"A job name consists of lower-case letters, digits and underscores, unlike {job!r}"
        )
    return RUN_BATCH_PREFIX + batch_id(run_time) + (f"_by_{job}" if job else "")


def job_of_batch(name: str) -> str | None:
    """Extract the job name from a batch name, or return ``None`` if it has none."""
    match = re.fullmatch(RUN_BATCH_PREFIX + "[0-9]{14}_by_([a-z0-9_]+)", name)
    return match[1] if match else None


def join_feeds(
    feeds: Mapping[str, CsvFiles], workspace: Workspace, null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Join the feeds into enriched plays, keeping exactly the columns that appear in at least one file header."""
    feed_dfs = {
        feed: read_with_extra_columns(feeds[feed], columns, null_tokens)
        for feed, columns in schemas.FEED_SCHEMAS.items()
    }
    # Materialize first to avoid reparsing the CSV when the join sizes the dimensions or scans the plays for hot keys.
    joined = enrich(
        *workspace.materialize_all(
            feed_dfs["streams"], feed_dfs["users"], feed_dfs["songs"]
        )
    )
    header_columns = {name for files in feeds.values() for name in files.column_names}
    # A batch needs at least one column, so fall back to "id", which is not a required column.
    return joined.drop(
        *(schemas.ENRICHED_PLAY_SCHEMA.keys() - (header_columns or {"id"}))
    )


def stage_landed_files(
    landing: LandingArea,
    staging: StagingArea,
    name: str,
    workspace: Workspace,
    options: IngestOptions,
) -> bool:
    """Stage all landed files as the batch ``name``. Return ``False`` without staging if any feed has no CSV file."""
    feeds = landing.inspect(workspace)
    if missing_feeds := [feed for feed, files in feeds.items() if not files.exist()]:
        log.info("No CSV file has landed for: %s", ", ".join(missing_feeds))
        return False
    staging.stage(
        join_feeds(feeds, workspace, options.null_tokens),
        name,
        options.stage_as_parquet,
    )
    log.info("Staged %s", name)
    return True


def required_column_report(spark: SparkSession, table: str) -> DataFrame:
    """Report the presence, data type and null-or-empty count of each required column in ``table``."""
    df = spark.table(table)
    types = dict(df.dtypes)
    validation = check_columns(types)
    log.log(
        logging.INFO if validation.passed else logging.WARNING,
        "%s: %s",
        table,
        validation.message,
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(name in types).alias("present"),
            F.lit(types.get(name)).cast("string").alias("data_type"),
            F.count("*").alias("row_count"),
            F.expr(
                f"count_if(nullif(string({name if name in types else 'NULL'}), '') IS NULL)"
            ).alias("null_count"),
        )
        for position, name in enumerate(schemas.REQUIRED_COLUMNS, start=1)
    )
    report = df.agg(F.array(*column_stats).alias("columns"))
    return report.select(F.inline("columns"), F.lit(validation.passed).alias("result"))


def ingest_and_stage(
    spark: SparkSession, data_dir: str, run_time: datetime = SNAPSHOT_RUN_TIME
) -> DataFrame:
    """Stage the landing snapshot as one batch and read it back. The result is empty if any feed has no file."""
    workspace = Workspace(spark, "ingest")
    staging = StagingArea(workspace, workspace.path("staging"))
    landing = restored_landing_area(workspace, data_dir)
    stage_landed_files(
        landing, staging, batch_name(run_time), workspace, IngestOptions()
    )
    staged = staging.read()
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in schemas.ENRICHED_PLAY_SCHEMA
        if name not in staged.columns
    }
    parsed = parse_columns(
        staged.withColumns(missing_columns), schemas.ENRICHED_PLAY_SCHEMA
    )
    return parsed.select(
        F.lit(batch_id(run_time)).alias("batch_id"), *schemas.ENRICHED_PLAY_SCHEMA
    )


def catalog_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows as CSV, register them as a table with an inferred schema, and validate its columns."""
    staging_dir = Workspace(spark, "catalog").path("staging")
    staged_csv_writer(
        read_table(spark, data_dir, "staged_plays").drop("batch_file")
    ).save(staging_dir)
    table = table_name_for("staged", staging_dir)
    register_table(spark, table, staging_dir, "csv", **STAGED_CSV, inferSchema="true")
    return required_column_report(spark, table)
