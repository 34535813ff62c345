"""Check that streams match the batch results when micro-batches are redelivered, and are no-ops without new input."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    in_background,
    collect_sorted_rows,
    run_sql,
    write_files,
    write_tables,
)
from tunemill.jobs.kpi_job import restored_serving_table
from tunemill.jobs.landing_checks_sql import PLAYS_BY_NAME
from tunemill.jobs.rehearsals_sql import SERVED_AFTER_RUN
from tunemill.plans.kpis_sql import ENRICHED_PLAYS
from tunemill.sources.batch_log import hash_bucket
from tunemill.sources.serving import ServingTable
from tunemill.sources.tables import LISTENING_TABLES, read_table, read_tables
from tunemill.sources.workspace import Workspace
from tunemill.streaming import replay_sql
from tunemill.streaming.base import LandingStream
from tunemill.streaming.kpis import KpiRefresh, LateDimensionRepair
from tunemill.streaming.landed import LandingToServing
from tunemill.streaming.listeners import ListenerState, ListeningSessions
from tunemill.streaming.plays import DistinctPlays, PlayEnrichment, PlayIngest
from tunemill.streaming.replay import (
    append_to_inbox,
    build_replay_batch_filters,
    replay,
    replay_landing,
)
from tunemill.streaming.windows import HourlyGenreCounts, TrendingTracks

JOBS = {
    LandingToServing: ([], SERVED_AFTER_RUN),
    PlayIngest: ([], PLAYS_BY_NAME),
    PlayEnrichment: (["listeners", "songs"], ENRICHED_PLAYS),
    DistinctPlays: ([], replay_sql.DISTINCT_PLAYS),
    KpiRefresh: (["listeners", "songs"], replay_sql.SERVED_AFTER_ALL_PLAYS),
    LateDimensionRepair: ([], replay_sql.REPAIRED_MEASURES),
    HourlyGenreCounts: (["songs"], replay_sql.HOURLY_GENRE_COUNTS),
    TrendingTracks: ([], replay_sql.TRENDING_TRACKS),
    ListenerState: ([], replay_sql.LISTENER_STATE),
    ListeningSessions: ([], replay_sql.LISTENING_SESSIONS),
}


def process_new_rows(job, table_name, sql):
    append_to_inbox(table_name, job.spark.sql(sql), job.inbox)
    job.catch_up()
    return collect_sorted_rows(job.read())


def replay_with_a_crash(spark, data, job_type):
    """Replay a job that crashes once after publishing its second batch; return its output and processed batch IDs."""
    processed_batch_ids = []

    class CrashingJob(job_type):
        def process(self, batch, batch_id):
            super().process(batch, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("crashed")

        def catch_up(self):
            if processed_batch_ids == [0]:
                with pytest.raises(StreamingQueryException, match="crashed"):
                    super().catch_up()
            super().catch_up()

    dimensions, _ = JOBS[job_type]
    job_kwargs = dict(zip(dimensions, read_tables(spark, data, *dimensions)))
    if job_type in (KpiRefresh, LandingToServing):
        job_kwargs["serving"] = restored_serving_table(Workspace(spark, "test"), data)
    if issubclass(job_type, LandingStream):
        return (
            replay_landing(
                partial(CrashingJob, **job_kwargs), spark, data, job_type.feeds, waves=2
            ).toArrow(),
            processed_batch_ids,
        )
    source_tables = {name: read_table(spark, data, name) for name in LISTENING_TABLES}
    return (
        replay(partial(CrashingJob, **job_kwargs), source_tables, waves=2).toArrow(),
        processed_batch_ids,
    )


@pytest.fixture(scope="module")
def crashed(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=2)
    )
    with in_background(partial(replay_with_a_crash, spark, data_dir), JOBS) as futures:
        yield data_dir, futures


@pytest.mark.parametrize("job_type", JOBS)
def test_retry_is_idempotent_after_crash_between_publish_and_commit(crashed, job_type):
    data_dir, futures = crashed
    actual, processed_batch_ids = futures[job_type].result()
    assert_same_rows(actual, run_sql(JOBS[job_type][1], data_dir))
    assert processed_batch_ids == [0, 1, 1]


def test_ingest_writes_only_when_new_file_lands(spark, tmp_path):
    def run_ingest():
        job = PlayIngest(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
        job.catch_up()
        return collect_sorted_rows(job.read().select("user_id")), sorted(
            (tmp_path / "out" / "plays").rglob("*")
        )

    feed_dir = tmp_path / "landing" / "ingestion_folder" / "streams"
    assert run_ingest() == ([], [])
    write_files(feed_dir, {"a.csv": "user_id\n1\n"})
    first_result = run_ingest()
    write_files(feed_dir, {"b.csv.tmp": "user_id\n9\n"})
    assert run_ingest() == first_result
    write_files(feed_dir, {"late/b.csv": "track_id,user_id\nt,2\n"})
    assert run_ingest()[0] == [(1,), (2,)]


def test_late_play_merges_sessions_across_week_boundary(spark, tmp_path):
    job = ListeningSessions(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    build_play_sql = (
        "SELECT 1L user_id, '{}' track_id, timestamp'{}' listen_time".format
    )
    two_sessions_sql = f"{build_play_sql('a', '2025-01-08 23:30')} UNION ALL {build_play_sql('b', '2025-01-09 00:30')}"
    assert len(process_new_rows(job, "plays", two_sessions_sql)) == 2
    merged_session = (
        1,
        datetime(2025, 1, 8, 23, 30),
        datetime(2025, 1, 9, 0, 30),
        3,
        2,
    )
    assert process_new_rows(job, "plays", build_play_sql("a", "2025-01-09 00:00")) == [
        merged_session
    ]


def test_late_dimensions_regroup_and_fan_out_earlier_plays(spark, tmp_path):
    job = LateDimensionRepair(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    song_sql = "SELECT 't' track_id, 'pop' track_genre, 100L duration_ms"
    assert process_new_rows(job, "plays", "SELECT 1L user_id, 't' track_id") == [
        (None, None, 1, 1, None)
    ]
    assert process_new_rows(job, "songs", song_sql) == [(None, "pop", 1, 1, 100)]
    append_to_inbox("songs", spark.sql(song_sql), job.inbox)
    actual = process_new_rows(
        job, "listeners", "SELECT 1L user_id, date'2025-01-01' created_at"
    )
    assert actual == [(datetime(2025, 1, 1).date(), "pop", 2, 1, 200)]


def test_replay_batches_are_non_empty_with_skewed_arrival_times(spark):
    df = spark.range(1000).selectExpr("timestamp_micros(least(id, 2)) AS landed_at")
    assert [
        df.filter(batch_filter).count()
        for batch_filter in build_replay_batch_filters(df, 3)
    ] == [1, 1, 998]


def corrupt_partitions(directory, exclude):
    """Corrupt all partitions not matching ``exclude``, so that any read or rewrite of them can be detected."""
    corrupted_files = [
        file
        for file in directory.rglob("*.parquet")
        if not any(fragment in str(file) for fragment in exclude)
    ]
    for file in corrupted_files:
        file.write_bytes(b"spoilt")
    assert corrupted_files
    return lambda: all(file.read_bytes() == b"spoilt" for file in corrupted_files)


def get_bucket(spark, key_sql, num_buckets):
    return (
        spark.sql(f"SELECT {key_sql} AS key")
        .select(hash_bucket("key", num_buckets))
        .first()[0]
    )


def week_partition_for_month(month):
    return f"span={(datetime(2024, month, 1) - datetime(1970, 1, 1)).days // 7}/"


# Listener n signed up in month n + 1 of 2024 and plays track n.
LISTENERS_SQL = "SELECT id user_id, make_date(2024, int(id) + 1, 1) created_at FROM range(0, 9, 1, 1)"
SONGS_SQL = "SELECT string(id) track_id, 'pop' track_genre, 'Echo' track_name, 10L duration_ms FROM range(0, 9, 1, 1)"
PLAYS_SQL = "SELECT id user_id, string(id) track_id, timestamp'2025-01-06' listen_time FROM range({}, {}, 1, 1)".format


def test_kpi_refresh_reads_only_affected_days_and_uses_latest_listeners(
    spark, tmp_path
):
    serving = ServingTable(spark, f"{tmp_path}/serving")
    listener_snapshots = [spark.sql(LISTENERS_SQL).filter("user_id < 8")]
    job = KpiRefresh(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        lambda: listener_snapshots[-1],
        spark.sql(SONGS_SQL),
        serving,
    )
    assert [row[2] for row in process_new_rows(job, "plays", PLAYS_SQL(0, 9))] == [
        1
    ] * 8
    assert collect_sorted_rows(
        serving.rejects().select("date", "track_genre", "listen_count")
    ) == [(None, "pop", 1)]

    listener_snapshots.append(spark.sql(LISTENERS_SQL))
    others_unchanged = corrupt_partitions(
        tmp_path / "out" / "tallies",
        [week_partition_for_month(8), week_partition_for_month(9)],
    )
    assert [row[2] for row in process_new_rows(job, "plays", PLAYS_SQL(7, 9))] == [
        1
    ] * 7 + [2, 1] and others_unchanged()


def test_dimension_repair_reads_only_affected_buckets_and_days(spark, tmp_path):
    job = LateDimensionRepair(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    append_to_inbox("listeners", spark.sql(LISTENERS_SQL), job.inbox)
    append_to_inbox("songs", spark.sql(SONGS_SQL), job.inbox)
    process_new_rows(job, "plays", PLAYS_SQL(0, 9))
    user_bucket, track_bucket = (
        f"bucket={get_bucket(spark, key, 8)}/" for key in ("0L", "'0'")
    )
    required_paths = [
        f"listeners/{user_bucket}",
        f"songs/{track_bucket}",
        f"by_track/{track_bucket}",
        week_partition_for_month(1),
        "measures",
    ]
    others_unchanged = corrupt_partitions(tmp_path / "out", required_paths)
    assert [
        row[2] for row in process_new_rows(job, "songs", f"{SONGS_SQL} WHERE id = 0")
    ] == [2] + [1] * 8 and others_unchanged()


@pytest.mark.parametrize("job_type", [ListenerState, ListeningSessions])
def test_unaffected_listener_buckets_are_not_read_or_rewritten(
    spark, tmp_path, job_type
):
    job = job_type(spark, f"{tmp_path}/in", f"{tmp_path}/out", buckets=8)
    process_new_rows(job, "plays", PLAYS_SQL(0, 40))
    others_unchanged = corrupt_partitions(
        tmp_path / "out",
        [f"{name}={get_bucket(spark, '0L', 8)}_" for name in ("week", "weeks")],
    )
    append_to_inbox("plays", spark.sql(PLAYS_SQL(0, 1)), job.inbox)
    job.catch_up()
    written_df = spark.read.parquet(
        *map(str, (tmp_path / "out").rglob("batch_id=1/*.parquet"))
    )
    assert (
        set(collect_sorted_rows(written_df.select("user_id"))) == {(0,)}
        and others_unchanged()
    )


def test_landing_to_serving_waits_for_valid_feeds_and_applies_late_corrections(
    spark, tmp_path
):
    def land_and_process(files):
        write_files(tmp_path / "landing" / "ingestion_folder", files)
        job = LandingToServing(
            spark, f"{tmp_path}/landing", f"{tmp_path}/out", serving, buckets=2
        )
        job.catch_up()
        return collect_sorted_rows(job.read().select("date", "listen_count"))

    serving = ServingTable(spark, f"{tmp_path}/serving")
    initial_files = {
        "streams/a.csv": "user_id,track_id,listen_time\n1,t\n2,t\n2,t\n",
        "songs/a.csv": "track_id,track_genre,track_name,artists,album_name,popularity,duration_ms,explicit\nt,pop\n",
        "users/a.csv": "user_id,created_at\n1,2025-01-01\n",
    }
    assert land_and_process(initial_files) == []
    assert land_and_process({"users/b.csv": "user_name,user_age,user_country\n"}) == [
        ("2025-01-01", 1)
    ]
    assert collect_sorted_rows(serving.rejects().select("date", "listen_count")) == [
        (None, 2)
    ]
    assert land_and_process({"users/_c.csv": "user_id,created_at\n2,2025-02-02\n"}) == [
        ("2025-01-01", 1),
        ("2025-02-02", 2),
    ]
    files_before = sorted(tmp_path.rglob("*"))
    land_and_process({})
    assert sorted(tmp_path.rglob("*")) == files_before
