"""Tests for CLI commands outside the daily job; ``test_daily_etl`` covers the rest."""

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables
from tunemill import cli
from tunemill.jobs.kpi_job_sql import SERVING_ROWS
from tunemill.plans.crew_sql import CREW_HEADCOUNTS
from tunemill.sources.serving import ServingTable
from tunemill.sources.tables import read_table
from tunemill.streaming.replay import append_to_inbox


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "tables", **make_edge_case_tables())


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.find_queries().keys()
        and "daily_genre_kpis" in descriptions
    )


def test_query_writes_results_to_new_directory(spark, data, tmp_path):
    cli.main(
        ["query", "crew_headcounts", "--data-dir", data, f"--output={tmp_path}/out"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_sql(CREW_HEADCOUNTS, data)
    )


def test_stream_processes_available_data_and_stops(spark, data, tmp_path):
    append_to_inbox("plays", read_table(spark, data, "plays"), f"{tmp_path}/in")
    command = [
        "stream",
        "kpi-refresh",
        f"--inbox={tmp_path}/in",
        f"--output={tmp_path}/out",
    ]
    with pytest.raises(SystemExit, match="needs --data-dir"):
        cli.main(command)
    cli.main([*command, "--data-dir", data])
    assert_same_rows(
        ServingTable(spark, f"{tmp_path}/out/serving").read(),
        run_sql(SERVING_ROWS, data),
    )


@pytest.mark.parametrize(
    ("day", "expected"), [("signup", "2024-12-01"), ("listen", "2025-01-06")]
)
def test_kpi_job_aggregates_by_selected_date_column(spark, tmp_path, day, expected):
    spark.sql(
        """SELECT 1L user_id, 't' track_id, 'pop' track_genre, 'Echo' track_name, 5L duration_ms,
                  '2024-12-01' created_at, '2025-01-06T23:59:59' listen_time"""
    ).createOrReplaceTempView("one_play")
    cli.main(
        ["kpi-job", "--source-table=one_play", f"--serving={tmp_path}", f"--day={day}"]
    )
    assert collect_sorted_rows(
        ServingTable(spark, str(tmp_path)).read().select("date")
    ) == [(expected,)]
