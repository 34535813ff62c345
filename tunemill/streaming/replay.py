"""Replay historical data through a streaming job to bootstrap or validate it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.concurrency import run_concurrently
from tunemill.sources.csv_files import CSV_SUFFIX
from tunemill.sources.landing import INGESTION_FOLDER, LandingArea
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace
from tunemill.streaming.base import StreamJob

DEFAULT_REPLAY_BATCHES = 3


class RehearsedStop(Exception):
    """Raised to simulate a job crash during a replay, which then restarts the job."""


def build_replay_batch_filters(rows: DataFrame, waves: int) -> list[Column]:
    """Build filters that split the full ``landed_at`` range into ``waves`` consecutive replay batches.

    Each batch covers roughly the same number of distinct arrival times. No batch is empty if ``rows`` has at least
    ``waves`` distinct arrival times.
    """
    landed_micros = F.unix_micros("landed_at")
    quantiles = [i / waves for i in range(1, waves + 1)]
    arrival_times = rows.select(landed_micros.alias("time")).distinct()
    cutoffs = (
        arrival_times.agg(F.percentile_approx("time", quantiles, 100)).first()[0]
        or [0] * waves
    )
    cutoff_filters = [
        F.lit(False),
        *(
            F.col("landed_at") <= F.timestamp_micros(F.lit(cutoff))
            for cutoff in cutoffs[:-1]
        ),
        F.lit(True),
    ]
    return [~earlier & later for earlier, later in pairwise(cutoff_filters)]


def append_to_inbox(table: str, rows: DataFrame, inbox: str) -> None:
    """Append ``rows`` to the table's inbox directory as new Parquet files."""
    rows.write.mode("append").parquet(f"{inbox}/{table}", compression="zstd")


def replay(
    job_factory: Callable[..., StreamJob],
    tables: Mapping[str, DataFrame],
    waves: int = DEFAULT_REPLAY_BATCHES,
    write_batch: Callable[[str, DataFrame, str], None] = append_to_inbox,
) -> DataFrame:
    """Replay ``tables`` through a job in ``landed_at`` order and return its final output.

    ``job_factory`` takes the Spark session, inbox path and output path. The job stops after each replay batch, and a
    new instance resumes from persisted state only. The first table determines the batch boundaries.
    """
    primary_df = next(iter(tables.values()))
    spark = primary_df.sparkSession
    workspace = Workspace(spark, "replay")
    inbox = workspace.path("inbox")
    create_job = partial(job_factory, spark, inbox, workspace.path("output"))
    for batch_filter in build_replay_batch_filters(primary_df, waves):
        run_concurrently(
            spark,
            *(
                partial(write_batch, table, df.filter(batch_filter), inbox)
                for table, df in tables.items()
            ),
        )
        try:
            create_job().catch_up()
        except StreamingQueryException as exc:
            if RehearsedStop.__name__ not in str(exc):
                raise
            create_job().catch_up()
    return create_job().read()


def replay_landing(
    job_factory: Callable[..., StreamJob],
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    waves: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """:func:`replay` all landing snapshot files into a landing area. Files in ``feeds`` determine the batch boundaries."""

    def restore_files(_: str, files: DataFrame, inbox: str) -> None:
        LandingArea(spark, inbox).restore(files)

    files = read_table(spark, data_dir, "landing_files")
    path = F.col("file_path")
    is_watched = path.rlike(
        f"^{INGESTION_FOLDER}/({'|'.join(feeds)})/"
    ) & path.endswith(CSV_SUFFIX)
    return replay(
        job_factory,
        {"watched": files.filter(is_watched), "others": files.filter(~is_watched)},
        waves,
        restore_files,
    )
