"""Run the listening analytics jobs. Any scheduler can call these commands, and retry them after a failure."""

from __future__ import annotations

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import tunemill
from tunemill.jobs.compaction import CompactArchive
from tunemill.jobs.daily_etl import Locations, Status, run_daily_etl
from tunemill.jobs.ingest import IngestOptions
from tunemill.jobs.kpi_job import run_kpi_job
from tunemill.jobs.landing_checks import (
    clean_plays,
    files_with_unclosed_quotes,
    quarantine_invalid_files,
)
from tunemill.jobs.retention import move_to_archive
from tunemill.operators.kpis import LISTEN_DAY, SIGNUP_DAY
from tunemill.plans.quality import kpi_violations
from tunemill.session import build_session
from tunemill.sources.archive import Archive
from tunemill.sources.landing import LandingArea
from tunemill.sources.serving import ServingTable
from tunemill.sources.staging import StagingArea
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace
from tunemill.streaming.kpis import KpiRefresh, LateDimensionRepair
from tunemill.streaming.landed import LandingToServing
from tunemill.streaming.listeners import ListenerState, ListeningSessions
from tunemill.streaming.plays import DistinctPlays, PlayEnrichment, PlayIngest
from tunemill.streaming.windows import HourlyGenreCounts, TrendingTracks

# The exit code when the command ran, but the data failed its checks.
EXIT_BAD_DATA = 3

KPI_DAYS = {"signup": SIGNUP_DAY, "listen": LISTEN_DAY}

STREAMS = {
    "landing-to-serving": LandingToServing,
    "ingest": PlayIngest,
    "enrich": PlayEnrichment,
    "distinct": DistinctPlays,
    "kpi-refresh": KpiRefresh,
    "dimension-repair": LateDimensionRepair,
    "hourly-counts": HourlyGenreCounts,
    "trending": TrendingTracks,
    "listener-state": ListenerState,
    "sessions": ListeningSessions,
}


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job packages that takes a session and a folder of tables, by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.walk_packages(tunemill.__path__, "tunemill.")
        if module.name.split(".")[1]
        in ("plans", "jobs", "streaming", "graph", "models")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def daily_etl(spark: SparkSession, options: Namespace) -> int:
    """Turn the landed CSV files into served KPIs and an archived batch."""
    locations = Locations(
        options.landing, options.staging, options.archive, options.serving
    )
    ingest = IngestOptions(tuple(options.null_token), options.stage_as_parquet)
    result = run_daily_etl(
        spark,
        locations,
        options.run_time,
        options=ingest,
        job=options.job,
        resume=options.resume,
    )
    print(result.status.value, *result.missing_columns)
    _print_retired(result.retired_batches)
    return EXIT_BAD_DATA if result.status is Status.VALIDATION_FAILED else 0


def kpi_job(spark: SparkSession, options: Namespace) -> None:
    """Compute the KPIs of a catalog table of enriched plays and upsert them into the serving table."""
    serving = ServingTable(spark, options.serving)
    run_kpi_job(
        spark, options.source_table, serving, options.run_time, KPI_DAYS[options.day]
    )


def archive(spark: SparkSession, options: Namespace) -> None:
    """Copy every staged batch to the archive, then purge the runs' batches from staging."""
    staging = StagingArea(Workspace(spark, "retention"), options.staging)
    _print_retired(move_to_archive(staging, Archive(spark, options.archive)))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Store each archived row once per run of batches in a new folder, and prove that every batch comes back."""
    CompactArchive(spark, options.output).build(Archive(spark, options.archive))


def restore(spark: SparkSession, options: Namespace) -> None:
    """Write one batch of a compacted archive to a new Parquet folder."""
    CompactArchive(spark, options.compacted).restore(options.batch).write.parquet(
        options.output
    )


def check_landing(spark: SparkSession, options: Namespace) -> int:
    """Quarantine copies of the landed files that lack a required column, and list those with an unclosed quote."""
    landing = LandingArea(spark, options.landing)
    workspace = Workspace(spark, "headers")
    invalid = (
        quarantine_invalid_files(landing, options.quarantine, workspace)
        .where("NOT is_valid")
        .drop("is_valid")
    )
    unclosed = files_with_unclosed_quotes(landing, workspace).selectExpr(
        "file_path", "true AS unclosed_quote"
    )
    return _show_failures(
        workspace.materialize(invalid.join(unclosed, "file_path", "full"))
    )


def clean(spark: SparkSession, options: Namespace) -> None:
    """Write each clean landed play once to a new table, and the bad records to a new quarantine."""
    landing = LandingArea(spark, options.landing)
    plays = clean_plays(
        landing, options.output, options.quarantine, Workspace(spark, "clean")
    )
    plays.groupBy("status").sum("copies").show()


def audit(spark: SparkSession, options: Namespace) -> int:
    """List the served items that break a rule."""
    return _show_failures(kpi_violations(ServingTable(spark, options.serving).read()))


def lookup(spark: SparkSession, options: Namespace) -> None:
    """Print the served items of one date as JSON lines."""
    items = ServingTable(spark, options.serving).lookup(options.date, options.genre)
    for (item,) in (
        items.orderBy("track_genre").selectExpr("to_json(struct(*))").toLocalIterator()
    ):
        print(item)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    job_type = STREAMS[options.name]
    needs = inspect.signature(job_type).parameters
    dimensions = [name for name in ("listeners", "songs") if name in needs]
    if dimensions and not options.data_dir:
        raise SystemExit(
            f"The {options.name} stream needs --data-dir, to read the {' and '.join(dimensions)}"
        )
    inputs = {
        name: partial(read_table, spark, options.data_dir, name) for name in dimensions
    }
    if "serving" in needs:
        inputs["serving"] = ServingTable(
            spark, options.serving or f"{options.output}/serving"
        )
    job = job_type(spark, options.inbox, options.output, **inputs)
    if options.every:
        job.run_every(options.every)
    else:
        job.catch_up()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query over a folder of tables, and show its first rows or write all to a new Parquet folder."""
    result = find_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_parser() -> ArgumentParser:
    """The command line: one subcommand for each function above."""
    parser = ArgumentParser(prog="tunemill", description=__doc__)
    parser.add_argument(
        "--master", help="such as 'local[*]'; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as key=value",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries and what they return.")

    def command(run: Callable, *required: str) -> ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in required:
            subparser.add_argument(option, required=True)
        return subparser

    run_time = {
        "type": datetime.fromisoformat,
        "default": datetime.now(timezone.utc),
        "help": "ISO time; default now",
    }
    options = command(daily_etl, "--landing", "--staging", "--archive", "--serving")
    options.add_argument("--run-time", **run_time)
    options.add_argument("--job", help="this job's name, if others share its folders")
    options.add_argument(
        "--resume",
        action="store_true",
        help="reuse the batch that an earlier attempt staged",
    )
    options.add_argument(
        "--null-token",
        action="append",
        default=[],
        help="text to read as null; may be repeated",
    )
    options.add_argument(
        "--stage-as-parquet",
        action="store_true",
        help="stage the batch as Parquet instead of CSV",
    )

    options = command(kpi_job, "--source-table", "--serving")
    options.add_argument("--run-time", **run_time)
    options.add_argument(
        "--day",
        choices=KPI_DAYS,
        default="signup",
        help="the day that plays are counted under",
    )

    command(archive, "--staging", "--archive")
    command(compact, "--archive", "--output")
    command(restore, "--compacted", "--batch", "--output")
    command(check_landing, "--landing", "--quarantine")
    command(clean, "--landing", "--output", "--quarantine")
    command(audit, "--serving")
    command(lookup, "--serving", "--date").add_argument("--genre")

    options = command(stream, "--inbox", "--output")
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--data-dir", help="folder with the listeners and songs tables"
    )
    options.add_argument(
        "--serving", help="serving table to refresh; default below --output"
    )
    options.add_argument(
        "--every", type=pd.Timedelta, help="trigger interval, such as '5 minutes'"
    )

    options = command(query, "--data-dir")
    options.add_argument(
        "name", choices=find_queries(), metavar="name", help="see the list command"
    )
    options.add_argument("--output")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(arguments)
    if options.command == "list":
        for name, function in sorted(find_queries().items()):
            print(
                f"{name:34}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunemill").setLevel(logging.INFO)
    spark = build_session(
        f"tunemill {options.command}", options.master, dict(options.conf)
    )
    return options.run(spark, options) or 0


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _print_retired(locations: Sequence[str]) -> None:
    for location in locations:
        print("retired", location)


def _show_failures(failures: DataFrame) -> int:
    count = failures.count()
    print(count, "failed")
    if count:
        failures.show(truncate=False)
    return EXIT_BAD_DATA if count else 0
