"""Check that writes touch only the affected data and that a run deletes only the files it created."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    records,
    collect_sorted_rows,
    run_sql,
    utc,
    write_files,
    write_tables,
)
from tunemill.jobs import backfill
from tunemill.jobs.backfill_sql import BACKFILLED_KPIS
from tunemill.jobs.song_catalog import SongCatalog
from tunemill.jobs.song_catalog_sql import CURRENT_SONGS
from tunemill.sources.batch_log import PartitionedLog, RunningTotals
from tunemill.sources.catalog import register_table
from tunemill.sources.filesystem import StoragePath
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.landing import LandingArea
from tunemill.sources.tables import read_listening_tables, read_table
from tunemill.sources.workspace import Workspace, get_checkpoint_dir


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


@pytest.fixture
def table(spark, tmp_path):
    columns = {"key": "int", "value": "string"}
    keyed_table = KeyedTable(
        spark, str(tmp_path), columns, ["key"], tens=F.floor(F.col("key") / 10)
    )
    keyed_table.upsert(
        spark.sql("FROM VALUES (1, 'old'), (2, 'old'), (11, 'old') AS t(key, value)")
    )
    return keyed_table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = list_parquet_files(tmp_path / "tens=1")
    table.upsert(spark.sql("FROM VALUES (2, NULL), (3, 'new') AS t(key, value)"))
    assert sorted(collect_sorted_rows(table.read())) == [
        (1, "old"),
        (2, None),
        (3, "new"),
        (11, "old"),
    ]
    assert (
        unaffected_files and list_parquet_files(tmp_path / "tens=1") == unaffected_files
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = spark.range(20).selectExpr(
        "id AS key", "if(id = 19, raise_error('lost'), 'new') AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite_partitions(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_partitioned_log_lists_only_requested_partitions(spark, tmp_path):
    log = PartitionedLog(
        spark, str(tmp_path), {"id": "bigint"}, tens=F.floor(F.col("id") / 10)
    )
    for batch_id, start_id in ((0, -1), (1, 2), (1, 2), (2, 3)):
        log.write(spark.range(start_id, 30, 10), batch_id)
    pruned_df = log.read_part([1, 7], range(2))
    assert collect_sorted_rows(pruned_df) == [(12,), (19,)] and all(
        "tens=1/" in file for file in pruned_df.inputFiles()
    )
    assert log.partitions() == ["-1", "0", "1", "2"] and log.read().count() == 10


def test_interrupted_partition_swap_loses_no_rows(spark, table, tmp_path, monkeypatch):
    def fail_mid_swap(staged_df):
        KeyedTable.swap_in(table, staged_df.filter("key = 2"))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(table, "swap_in", fail_mid_swap)
        table.upsert(spark.sql("FROM VALUES (2, 'new'), (12, 'new') AS t(key, value)"))
    expected = [(1, "old"), (2, "new"), (11, "old"), (12, "new")]
    assert sorted(collect_sorted_rows(table.read())) == expected

    table.upsert(spark.sql("SELECT 21 AS key, 'later' AS value"))
    assert sorted(
        collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("tens"))
    ) == [*expected, (21, "later")]


def test_running_totals_compact_and_expire_only_own_directories(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    for batch_ids in ([0], [1, 2, 2, 3, 3, 4, 5, 6, 6, 7]):
        totals = RunningTotals(
            spark,
            str(tmp_path),
            {"key": "int", "n": "bigint"},
            sum_by_key,
            3,
            part=F.col("key"),
        )
        for batch_id in batch_ids:
            totals.add(
                spark.sql(f"SELECT explode(array(1, {batch_id + 2})) AS key, 1L AS n"),
                batch_id,
            )
            assert collect_sorted_rows(totals.totals([1])) == [(1, batch_id + 1)]
            assert (
                sum(
                    n
                    for _, n in collect_sorted_rows(totals.parts([1], before=batch_id))
                )
                == batch_id
            )
    dir_names = sorted(directory.name for directory in (tmp_path / "part=1").iterdir())
    # The three-directory compaction threshold was reached before batches 3, 5 and 7. Another instance wrote batch 0.
    assert dir_names == ["batch_id=0", "batch_id=7", "before=7"]
    assert totals.totals().count() == 9


def test_backfill_does_not_rewrite_unaffected_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        plays=records(
            "user_id track_id listen_time",
            *((1, "t", utc(f"2025-01-0{day}")) for day in (6, 7, 7)),
        ),
        songs=records("track_id track_genre", ("t", "pop")),
    )
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    kpi_table = backfill.DailyKpiTable(spark, f"{tmp_path}/kpis", listeners, songs)
    kpi_table.load(plays.distinct())
    unaffected_files = list_parquet_files(tmp_path / "kpis" / "day=2025-01-06")
    kpi_table.backfill(plays, plays.filter("day(listen_time) = 7"))
    assert collect_sorted_rows(
        kpi_table.read().select(
            "listen_date", "listen_count", "unique_listeners", "refreshed"
        )
    ) == [
        (date(2025, 1, 6), 1, 1, False),
        (date(2025, 1, 7), 2, 1, True),
    ]
    assert (
        unaffected_files
        and list_parquet_files(tmp_path / "kpis" / "day=2025-01-06") == unaffected_files
    )


def test_backfill_handles_many_non_contiguous_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "MAX_TIME_RANGES", 2)
    data_dir = write_tables(tmp_path, **make_edge_case_tables())
    assert_same_rows(
        backfill.late_play_backfill(spark, data_dir), run_sql(BACKFILLED_KPIS, data_dir)
    )


def test_song_merge_is_idempotent_and_independent_of_batching(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_edge_case_tables())
    songs = read_table(spark, data_dir, "songs")
    catalog = SongCatalog(spark, f"{tmp_path}/catalog")
    for load_no, source_file in ((1, "c"), (2, "a"), (2, "a"), (3, "b")):
        catalog.merge(songs.filter(F.col("source_file") == source_file), load_no)
    assert_same_rows(catalog.read(), run_sql(CURRENT_SONGS, data_dir))
    assert catalog.rejects().count() == songs.filter("track_id IS NULL").count() > 0

    files_before = set(list_parquet_files(tmp_path / "catalog" / "songs"))
    catalog.merge(songs.filter("track_id = 'hit'"), 4)
    (added_file,) = (
        set(list_parquet_files(tmp_path / "catalog" / "songs")) ^ files_before
    )
    assert spark.read.parquet(str(added_file)).count() == 1


def test_workspace_is_under_checkpoint_dir_and_removes_only_own_paths(spark, tmp_path):
    external_dir = write_files(tmp_path, {"keep.txt": "not made by the run"})
    with Workspace(spark, "test") as workspace:
        assert workspace.root.startswith(
            StoragePath(spark, get_checkpoint_dir(spark)).qualified()
        )
        for path in (
            external_dir,
            get_checkpoint_dir(spark),
            workspace.path("../other"),
            f"{workspace.root}-sibling",
        ):
            with pytest.raises(PermissionError):
                workspace.remove(path)
    assert (
        not StoragePath(spark, workspace.root).exists()
        and (tmp_path / "keep.txt").exists()
    )


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    unconfigured_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    unconfigured_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_spark)
    unconfigured_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "precious", write_files(tmp_path, {"a.csv": "a"}), "csv")
    assert spark.table("precious").count() == 3


def test_snapshot_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="leads out of the folder"):
        LandingArea(spark, f"{tmp_path}/landing").restore(
            spark.sql("SELECT '../escaped' AS file_path, '' AS content")
        )
    assert not (tmp_path / "escaped").exists()
