"""Tests for the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest

from tests.support import physical_plan, sample_data_dir, settings
from tunemill.cli import find_queries
from tunemill.plans import audience, charts, crew, exploration, kpis, sketches

REPORTS = {
    name: query
    for name, query in find_queries().items()
    if query.__module__.startswith("tunemill.plans")
}


def get_query_plan(query, spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return physical_plan(query(spark, sample_data_dir("sf0.001")))


@pytest.mark.parametrize("name", REPORTS)
def test_no_cross_join_or_row_at_a_time_python_udf(spark, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_query_plan(REPORTS[name], spark),
    )


@pytest.mark.parametrize(
    "query",
    [
        kpis.daily_genre_kpis,
        kpis.top_songs_per_genre,
        kpis.top_genres_per_day,
        exploration.top_genres_by_distinct_tracks,
        charts.next_track_transitions,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, query):
    assert re.search("WindowGroupLimit .*Partial", get_query_plan(query, spark))


def test_joining_small_dimensions_does_not_shuffle_plays(spark):
    assert "hashpartitioning" not in get_query_plan(kpis.enrich_plays, spark)


@pytest.mark.parametrize(
    "query",
    [kpis.enrich_plays, kpis.daily_genre_kpis, exploration.song_users_plays_join],
)
def test_large_dimensions_are_salted_instead_of_broadcast(spark, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        plan = get_query_plan(query, spark)
    assert "Broadcast" not in plan and "_salt" in plan


def test_kpis_prune_unused_columns(spark):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", get_query_plan(kpis.daily_genre_kpis, spark))
    )
    required_columns = {
        "user_id",
        "track_id",
        "created_at",
        "track_genre",
        "track_name",
        "duration_ms",
    }
    assert set(re.findall(r"(\w+):", read_schemas)) == required_columns


def test_null_filters_are_pushed_down_to_scan(spark):
    plan = get_query_plan(audience.rolling_active_listeners, spark)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(listen_time)]" in plan


@pytest.mark.parametrize("query", [crew.crew_greetings, crew.crew_headcounts])
def test_each_payload_is_parsed_once(spark, query):
    assert get_query_plan(query, spark).count("from_json") == 1


def test_preview_does_not_hash_or_range_partition_plays(spark):
    assert not re.search(
        "hashpartitioning|rangepartitioning",
        get_query_plan(exploration.preview_plays, spark),
    )


def test_heavy_hitters_shuffle_only_sketches_using_tree_aggregation(spark):
    plan = get_query_plan(sketches.approx_heavy_tracks, spark)
    assert re.findall(r"Exchange .*\n.*partial_approx_top_k_(\w+)", plan) == [
        "combine",
        "combine",
        "accumulate",
    ]
    assert plan.count("Exchange") == 3


@pytest.mark.parametrize("broadcast_limit", ["32m", "-1"])
def test_kpis_scan_and_join_plays_once(spark, broadcast_limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        plan = get_query_plan(kpis.daily_genre_kpis, spark)
    assert plan.count("plays.parquet") == plan.count("songs.parquet") == 1
