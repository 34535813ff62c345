"""Integration tests for the on-disk output of the daily ETL job and its steps, using synthetic listeners and songs."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    collect_sorted_rows,
    sample_data_dir,
    settings,
    fetch_one_row,
    utc,
    write_files,
    write_tables,
)
from tunemill import cli, schemas
from tunemill.jobs.compaction import CompactArchive
from tunemill.jobs.daily_etl import (
    Locations,
    RunResult,
    Status,
    Step,
    run_daily_etl,
    stored_row_counts,
)
from tunemill.jobs.ingest import (
    IngestOptions,
    catalog_and_validate,
    join_feeds,
    required_column_report,
)
from tunemill.jobs.landing_checks import quarantine_invalid_files
from tunemill.jobs.rehearsals import SimulatedCrash, stop_after
from tunemill.sources.archive import Archive
from tunemill.sources.catalog import check_columns, register_table
from tunemill.sources.landing import LandingArea
from tunemill.sources.serving import ServingTable
from tunemill.sources.staging import StagingArea
from tunemill.sources.workspace import Workspace
from tunemill.streaming.plays import PlayIngest

RUN_TIME = utc("2025-04-13 01:02:03")
BATCH = "processed_data_20250413010203"

FILES = {
    "streams/a.csv": "user_id,track_id,listen_time,device\n"
    "1,t1,2025-01-06,web\n1.0,t1,2025-01-06,\nguest,t1,2025-01-06,\n",
    "users/a.csv": "user_id,user_name,user_age,user_country,created_at,origin\n"
    "1,Ann,30,NA,2025-01-01 10:00:00,import\n",
    "songs/a.csv": "track_id,artists,album_name,track_name,popularity,duration_ms,explicit,track_genre,origin\n"
    't1,Bo,None," ""A"",\r\nB ",5,1500,False,pop,upload\n',
}
FILES_MISSING_COLUMNS = {
    "songs/a.csv": "track_id,Artists,album_name,track_name,popularity,duration_ms,track_genre\n"
}
SERVED = [("2025-01-01", "pop", 2, 1, 3000, Decimal(3), ' "A",\r\nB ', "pop")]
LEFTOVER_BATCH_CSV = (
    "user_id,track_id,created_at,track_genre,duration_ms\r\n7,t1,2025-01-01,pop,9\r\n"
)


@pytest.fixture
def locations(tmp_path):
    return Locations.below(str(tmp_path))


def write_landing_files(locations, files):
    write_files(Path(locations.landing, "ingestion_folder"), files)


def counts(spark, locations):
    return tuple(stored_row_counts(Workspace(spark, "test"), locations).first())


def list_staged_batches(spark, locations):
    return sorted(StagingArea(Workspace(spark, "test"), locations.staging).batches())


@pytest.mark.parametrize("as_parquet", [False, True])
def test_run_writes_serving_rejects_and_archive_then_purges_staging(
    spark, locations, as_parquet
):
    write_landing_files(locations, FILES)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        result = run_daily_etl(
            spark,
            locations,
            RUN_TIME,
            options=IngestOptions(stage_as_parquet=as_parquet),
        )
    assert result == RunResult(Status.SUCCEEDED)

    serving = ServingTable(spark, locations.serving)
    assert collect_sorted_rows(serving.read()) == SERVED
    assert collect_sorted_rows(serving.rejects()) == [
        (None, "pop", 1, 0, 1500, Decimal("1.5"), None, None)
    ]
    archived = Archive(spark, locations.archive).read(
        ["listen_time", "device", "origin_x", "origin_y"]
    )
    assert (
        "2025-01-06 00:00:00",
        "web",
        "import",
        "upload",
        BATCH,
    ) in collect_sorted_rows(archived) and archived.count() == 3
    assert list(Path(locations.staging).iterdir()) == []
    assert len(list(Path(locations.landing).rglob("*.csv"))) == len(FILES)


@pytest.mark.parametrize(
    ("tokens", "expected"), [((), ("NA", "None")), (("NA", "null"), (None, "None"))]
)
def test_only_configured_tokens_are_read_as_null(spark, locations, tokens, expected):
    write_landing_files(locations, FILES)
    with Workspace(spark, "test") as workspace:
        joined = join_feeds(
            LandingArea(spark, locations.landing).inspect(workspace), workspace, tokens
        )
        assert collect_sorted_rows(
            joined.filter("device = 'web'").select("user_country", "album_name")
        ) == [expected]


@pytest.mark.parametrize(
    "files",
    [{}, {"streams/a.csv": "user_id\n1", "users/a.csv": "", "songs/a.CSV": "id\n1"}],
)
def test_nothing_is_written_unless_every_feed_has_a_file(
    spark, locations, tmp_path, files
):
    write_landing_files(locations, files)
    assert run_daily_etl(spark, locations, RUN_TIME) == RunResult(Status.NO_FILES)
    assert {folder.name for folder in tmp_path.iterdir()} <= {"landing"}


def test_invalid_batch_stays_staged_until_rerun_replaces_it(spark, locations):
    write_landing_files(locations, FILES | FILES_MISSING_COLUMNS)
    assert run_daily_etl(spark, locations, RUN_TIME) == RunResult(
        Status.VALIDATION_FAILED, ("artists", "explicit")
    )
    assert counts(spark, locations) == (3, 0, 0)
    (part_file,) = Path(locations.staging).rglob("*.csv")
    assert (
        next(csv.DictReader(part_file.read_text().splitlines()))["listen_time"]
        == "2025-01-06 00:00:00"
    )

    write_landing_files(locations, FILES)
    assert run_daily_etl(spark, locations, RUN_TIME).status is Status.SUCCEEDED
    assert counts(spark, locations) == (0, 3, 1)


def test_retry_after_crash_at_each_step_matches_uninterrupted_run(spark, locations):
    write_landing_files(locations, FILES)
    leftover_paths = [
        "processed_data_1.csv",
        "by_hand.csv",
        "processed_data_2/_temporary/0/x.csv",
    ]
    write_files(
        Path(locations.staging), dict.fromkeys(leftover_paths, LEFTOVER_BATCH_CSV)
    )
    for step in Step:
        with pytest.raises(SimulatedCrash):
            run_daily_etl(
                spark, locations, RUN_TIME, resume=True, after_step=stop_after(step)
            )
    result = run_daily_etl(spark, locations, RUN_TIME)

    assert collect_sorted_rows(ServingTable(spark, locations.serving).read()) == SERVED
    archived_counts = dict(
        collect_sorted_rows(Archive(spark, locations.archive).row_counts())
    )
    assert archived_counts == {BATCH: 3, "processed_data_1.csv": 1, "by_hand.csv": 1}
    assert list_staged_batches(spark, locations) == ["by_hand.csv"]
    assert [
        entry.name for entry in Path(locations.staging, "processed_data_2").iterdir()
    ] == ["_temporary"]
    # The retry deleted its own batch. The other run's batch is only soft-deleted (hidden but still on disk).
    assert not list(Path(locations.staging).glob(f"*{BATCH}"))
    assert [
        Path(location).read_bytes().decode() for location in result.retired_batches
    ] == [LEFTOVER_BATCH_CSV]


def test_resume_soft_deletes_batch_staged_by_previous_attempt(spark, locations):
    write_landing_files(locations, FILES)
    with pytest.raises(SimulatedCrash):
        run_daily_etl(spark, locations, RUN_TIME, after_step=stop_after(Step.STAGED))
    (retired_path,) = run_daily_etl(
        spark, locations, RUN_TIME, resume=True
    ).retired_batches
    assert Path(retired_path).exists() and counts(spark, locations) == (0, 3, 1)


def test_files_read_match_manifest_inputs(spark, locations, tmp_path):
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_dir/d.csv",
        "10:00 +%41.csv",
        "a:b/_x=1/1/2/3/e.csv",
        "f._COPYING_/f.csv",
    ]
    play_files = {
        f"streams/{name}": "user_id,track_id,listen_time\n1,t1,2025-01-06\n"
        for name in [*names, "_no.txt"]
    }
    write_landing_files(
        locations,
        {
            "users/_a.csv": FILES["users/a.csv"],
            "songs/.new/a.csv": FILES["songs/a.csv"],
            **play_files,
        },
    )
    landing = LandingArea(spark, locations.landing)
    workspace = Workspace(spark, "test")
    inputs = collect_sorted_rows(
        landing.manifest(workspace, "streams").filter("is_input").select("file_path")
    )
    assert len(inputs) == len(names)

    assert (
        collect_sorted_rows(
            landing.inspect(workspace)["streams"]
            .by_position()
            .select(landing.file_path())
        )
        == inputs
    )
    stream = PlayIngest(spark, locations.landing, f"{tmp_path}/ingested")
    stream.catch_up()
    assert collect_sorted_rows(stream.read().select("file_path")) == inputs
    assert (
        quarantine_invalid_files(landing, f"{tmp_path}/held", workspace)
        .filter("NOT is_valid")
        .isEmpty()
    )
    run_daily_etl(spark, locations, RUN_TIME)
    assert collect_sorted_rows(
        ServingTable(spark, locations.serving).read().select("listen_count")
    ) == [(len(names),)]


def test_csv_files_are_not_reparsed_after_first_read(spark, locations):
    def truncate_csv_files(folder):
        for file in Path(folder).rglob("*.csv"):
            file.write_bytes(b"")

    def truncate_staging_after_serving(step):
        if step is Step.SERVED:
            truncate_csv_files(locations.staging)

    write_landing_files(locations, FILES)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), Workspace(
        spark, "test"
    ) as workspace:
        run_daily_etl(
            spark, locations, RUN_TIME, after_step=truncate_staging_after_serving
        )
        joined = join_feeds(
            LandingArea(spark, locations.landing).inspect(workspace), workspace
        )
        truncate_csv_files(locations.landing)
        assert joined.count() == 3 and counts(spark, locations) == (0, 3, 1)


def test_compacted_archive_restores_batches_with_extra_columns(
    spark, locations, tmp_path
):
    batches = {"1": "aab", "2": "aac", "3": "ab", "4": "z" * 25_000}
    rows = [
        (name, track, None if track == "a" else "web")
        for name, tracks in batches.items()
        for track in tracks
    ]
    archive = Archive(spark, locations.archive)
    compacted = CompactArchive(spark, f"{tmp_path}/compact")
    archive.store(
        spark.createDataFrame(
            rows, "batch_file string, track_id string, `my.device` string"
        )
    )
    cli.main(
        ["compact", "--archive", locations.archive, f"--output={tmp_path}/compact"]
    )
    assert collect_sorted_rows(
        compacted.spans().select("track_id", "first_batch", "last_batch", "copies")
    ) == [
        ("a", "1", "2", 2),
        ("a", "3", "3", 1),
        ("b", "1", "1", 1),
        ("b", "3", "3", 1),
        ("c", "2", "2", 1),
        ("z", "4", "4", 25_000),
    ]
    cli.main(
        [
            "restore",
            f"--compacted={tmp_path}/compact",
            "--batch=2",
            f"--output={tmp_path}/second",
        ]
    )
    restored = spark.read.parquet(f"{tmp_path}/second").select(
        "track_id", "`my.device`"
    )
    assert (
        collect_sorted_rows(restored) == [("a", None), ("a", None), ("c", "web")]
        and compacted.restore("4").count() == 25_000
    )
    with pytest.raises(KeyError):
        compacted.restore("1b")
    archive.store(spark.sql("SELECT '3' AS batch_file, 'a' AS track_id"))
    assert not compacted.matches(archive)


def test_soft_deleted_batch_name_can_be_reused(spark, locations):
    archive_args = [
        "archive",
        "--staging",
        locations.staging,
        "--archive",
        locations.archive,
    ]
    write_files(
        Path(locations.staging),
        {"processed_data_1.csv": LEFTOVER_BATCH_CSV, "empty.csv": ""},
    )
    cli.main(archive_args)
    assert list_staged_batches(spark, locations) == ["empty.csv"]
    write_files(
        Path(locations.staging), {"processed_data_1.csv": LEFTOVER_BATCH_CSV + "8\r\n"}
    )
    cli.main(archive_args)
    assert counts(spark, locations) == (0, 2, 0)


def test_job_preserves_batch_staged_by_concurrent_job(spark, locations):
    write_landing_files(locations, FILES)

    def run_concurrent_job(step):
        if step is Step.STAGED:
            run_daily_etl(spark, locations, RUN_TIME)
            assert list_staged_batches(spark, locations) == [f"{BATCH}_by_v2"]

    run_daily_etl(spark, locations, RUN_TIME, job="v2", after_step=run_concurrent_job)
    assert counts(spark, locations) == (0, 6, 1)


@pytest.mark.parametrize("odd", [False, True])
def test_discovered_table_has_all_rows_and_columns(spark, tmp_path, odd):
    data_dir = (
        write_tables(tmp_path, **make_edge_case_tables())
        if odd
        else sample_data_dir("sf0.01")
    )
    required = schemas.REQUIRED_COLUMNS
    null_counts_sql = ", ".join(
        f"count(*) FILTER (coalesce({name}::varchar, '') = '') AS {name}"
        for name in required
    )
    expected = fetch_one_row(
        f"SELECT count(*) AS total, {null_counts_sql} FROM staged_plays", data_dir
    )
    report = catalog_and_validate(spark, data_dir).orderBy("position")
    assert [tuple(row) for row in report.drop("data_type").collect()] == [
        (name, position, True, expected["total"], expected[name], True)
        for position, name in enumerate(required, start=1)
    ]
    assert report.tail(1)[0].data_type == "boolean"


def test_column_validation_is_case_sensitive(spark, tmp_path):
    header = ",".join(schemas.REQUIRED_COLUMNS[:-1]).replace("artists", "Artists")
    register_table(
        spark,
        "cased",
        write_files(tmp_path, {"a.csv": f"{header},extra\n1\n"}),
        "csv",
        header="true",
    )
    missing = (
        required_column_report(spark, "cased")
        .filter("NOT present")
        .select("column_name", "null_count", "result")
    )
    assert collect_sorted_rows(missing) == [
        ("artists", 1, False),
        ("explicit", 1, False),
    ]
    assert (
        check_columns(spark.table("cased").columns).message
        == "Required columns missing: artists, explicit"
    )


def test_cli_end_to_end_from_landing_to_lookup(spark, locations, capsys):
    location_args = [f"--{name}={path}" for name, path in vars(locations).items()]
    write_landing_files(locations, FILES | FILES_MISSING_COLUMNS)
    assert (
        cli.main(["daily-etl", *location_args, "--run-time=2025-04-13"])
        == cli.EXIT_BAD_DATA
    )
    assert capsys.readouterr().out == "validation_failed artists explicit\n"

    write_landing_files(locations, FILES)
    assert cli.main(["daily-etl", *location_args, "--run-time=2025-04-13"]) == 0
    assert cli.main(["audit", "--serving", locations.serving]) == 0
    assert (
        cli.main(
            [
                "lookup",
                "--serving",
                locations.serving,
                "--date=2025-01-01",
                "--genre=pop",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["listen_count"] == 2


def test_files_with_invalid_headers_are_copied_to_quarantine(
    spark, locations, tmp_path
):
    write_landing_files(
        locations, FILES | FILES_MISSING_COLUMNS | {"users/deep/empty.csv": ""}
    )
    assert (
        cli.main(
            [
                "check-landing",
                "--landing",
                locations.landing,
                f"--quarantine={tmp_path}/held",
            ]
        )
        == cli.EXIT_BAD_DATA
    )
    quarantine_dir = tmp_path / "held" / "ingestion_folder"
    quarantined = {
        str(file.relative_to(quarantine_dir)): file.read_text()
        for file in quarantine_dir.rglob("*.csv")
    }
    assert quarantined == FILES_MISSING_COLUMNS | {"users/deep/empty.csv": ""}
    assert len(list(Path(locations.landing).rglob("*.csv"))) == 4


def test_clean_deduplicates_plays_and_quarantines_invalid_records_with_reason(
    spark, locations, tmp_path
):
    write_landing_files(locations, FILES)
    cli.main(
        [
            "clean",
            "--landing",
            locations.landing,
            f"--output={tmp_path}/clean",
            f"--quarantine={tmp_path}/bad",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/clean").select("user_id", "track_id")
    ) == [(1, "t1")]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad")) == [
        ("ingestion_folder/streams/a.csv", "guest", "t1", "2025-01-06", "bad_user_id")
    ]
