"""Check that every deterministic query matches its reference SQL."""

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    in_background,
    run_sql,
    sample_data_dir,
    settings,
    write_tables,
)
from tunemill.graph import identity, identity_sql, pagerank, pagerank_sql
from tunemill.jobs import (
    backfill,
    backfill_sql,
    compaction,
    compaction_sql,
    ingest,
    ingest_sql,
    kpi_job,
    kpi_job_sql,
    landing_checks,
    landing_checks_sql,
    rehearsals,
    rehearsals_sql,
    retention,
    retention_sql,
    song_catalog,
    song_catalog_sql,
)
from tunemill.models import genre_sets, genre_sets_sql
from tunemill.plans import (
    audience,
    audience_sql,
    charts,
    charts_sql,
    crew,
    crew_sql,
    exploration,
    exploration_sql,
    kpis,
    kpis_sql,
    quality,
    quality_sql,
)
from tunemill.streaming import kpis as streaming_kpis
from tunemill.streaming import landed, listeners, plays, replay_sql, windows

DEFINITIONS = {
    rehearsals.daily_etl_run: rehearsals_sql.SERVED_AFTER_RUN,
    rehearsals.daily_etl_restart: rehearsals_sql.SERVED_AFTER_RUN,
    rehearsals.daily_etl_successive_runs: rehearsals_sql.SERVED_AFTER_EACH_RUN,
    rehearsals.overlapping_daily_runs: rehearsals_sql.SERVED_AFTER_OVERLAPPING_RUNS,
    landed.stream_landing_to_serving: rehearsals_sql.SERVED_AFTER_RUN,
    plays.stream_ingest_plays: landing_checks_sql.PLAYS_BY_NAME,
    plays.stream_enrich_plays: kpis_sql.ENRICHED_PLAYS,
    plays.stream_distinct_plays: replay_sql.DISTINCT_PLAYS,
    streaming_kpis.stream_kpi_refresh: replay_sql.SERVED_AFTER_ALL_PLAYS,
    streaming_kpis.stream_late_dimension_repair: replay_sql.REPAIRED_MEASURES,
    windows.stream_hourly_genre_counts: replay_sql.HOURLY_GENRE_COUNTS,
    windows.stream_trending_tracks: replay_sql.TRENDING_TRACKS,
    listeners.stream_listener_state: replay_sql.LISTENER_STATE,
    listeners.stream_listening_sessions: replay_sql.LISTENING_SESSIONS,
    pagerank.track_pagerank: pagerank_sql.TRACK_PAGERANK,
    identity.song_identity_groups: identity_sql.SONG_IDENTITY_GROUPS,
    genre_sets.frequent_genre_sets: genre_sets_sql.FREQUENT_GENRE_SETS,
    ingest.ingest_and_stage: ingest_sql.STAGED_BATCH_QUERY,
    kpi_job.catalog_kpi_job: kpi_job_sql.SERVED_AFTER_STAGED_KPIS,
    kpi_job.kpi_upsert_changes: kpi_job_sql.KPI_UPSERT_CHANGES,
    kpi_job.serving_rows: kpi_job_sql.SERVING_ROWS,
    retention.archive_and_purge: retention_sql.BATCHES_AFTER_ARCHIVING,
    retention.purge_reconciled_batches: retention_sql.PURGE_DECISIONS,
    compaction.compact_archive: compaction_sql.ARCHIVE_SPANS,
    backfill.late_play_backfill: backfill_sql.BACKFILLED_KPIS,
    song_catalog.merge_song_catalog: song_catalog_sql.CURRENT_SONGS,
    landing_checks.landing_manifest: landing_checks_sql.LANDING_MANIFEST,
    landing_checks.csv_schema_inference: landing_checks_sql.INFERRED_COLUMN_TYPES,
    landing_checks.union_by_position: landing_checks_sql.PLAYS_BY_POSITION,
    landing_checks.union_by_name: landing_checks_sql.PLAYS_BY_NAME,
    landing_checks.validate_landed_headers: landing_checks_sql.HEADER_CHECKS,
    landing_checks.clean_landed_plays: landing_checks_sql.CLEANED_PLAYS,
    kpis.daily_genre_kpis: kpis_sql.DAILY_GENRE_KPIS,
    kpis.daily_genre_kpis_by_listen_day: kpis_sql.DAILY_GENRE_KPIS_BY_LISTEN_DAY,
    kpis.hourly_genre_kpis: kpis_sql.HOURLY_GENRE_KPIS,
    kpis.daily_genre_kpis_deduplicated: kpis_sql.DEDUPLICATED_KPIS,
    kpis.daily_genre_measures: kpis_sql.DAILY_GENRE_MEASURES,
    kpis.enrich_plays: kpis_sql.ENRICHED_PLAYS,
    kpis.song_play_counts: kpis_sql.SONG_PLAY_COUNTS,
    kpis.top_songs_per_genre: kpis_sql.TOP_SONGS_PER_GENRE,
    kpis.top_genres_per_day: kpis_sql.TOP_GENRES_PER_DAY,
    kpis.genre_kpi_rollup: kpis_sql.GENRE_KPI_ROLLUP,
    kpis.audience_kpi_cube: kpis_sql.AUDIENCE_KPI_CUBE,
    exploration.preview_plays: exploration_sql.EARLIEST_PLAYS,
    exploration.parse_staged_times: exploration_sql.PARSED_STAGED_TIMES,
    exploration.enrich_keep_keys: exploration_sql.PLAY_DRIVEN_JOIN,
    exploration.songs_users_join: exploration_sql.SONGS_WITH_LISTENERS,
    exploration.song_users_plays_join: exploration_sql.SONG_DRIVEN_JOIN,
    exploration.daily_genre_kpis_matched: exploration_sql.MATCHED_KPIS,
    exploration.daily_genre_kpis_song_driven: exploration_sql.SONG_DRIVEN_KPIS,
    exploration.kpis_by_date: exploration_sql.FIRST_MATCHED_MEASURES,
    exploration.avg_millis_per_user: exploration_sql.AVG_MILLIS_PER_USER,
    exploration.top_songs_by_distinct_tracks: exploration_sql.TOP_SONGS_BY_DISTINCT_TRACKS,
    exploration.top_genres_by_distinct_tracks: exploration_sql.TOP_GENRES_BY_DISTINCT_TRACKS,
    quality.profile_inputs: quality_sql.INPUT_PROFILES,
    quality.profile_joined: quality_sql.JOIN_PROFILES,
    quality.join_coverage_report: quality_sql.JOIN_COVERAGE,
    quality.late_arrival_report: quality_sql.LATE_ARRIVALS,
    quality.resent_play_files: quality_sql.RESENT_PLAY_FILES,
    quality.kpi_store_audit: quality_sql.KPI_VIOLATIONS,
    quality.archive_batch_changes: quality_sql.ARCHIVE_BATCH_CHANGES,
    audience.rolling_active_listeners: audience_sql.ROLLING_ACTIVE_LISTENERS,
    audience.signup_cohort_retention: audience_sql.SIGNUP_COHORT_RETENTION,
    audience.listener_engagement: audience_sql.LISTENER_ENGAGEMENT,
    audience.genre_audience_overlap: audience_sql.GENRE_AUDIENCE_OVERLAP,
    audience.listener_profile_history: audience_sql.LISTENER_PROFILE_HISTORY,
    audience.plays_with_profile_as_of: audience_sql.PLAYS_WITH_PROFILE_AS_OF,
    charts.weekly_top_artists: charts_sql.WEEKLY_TOP_ARTISTS,
    charts.weekly_track_chart: charts_sql.WEEKLY_TRACK_CHART,
    charts.genre_trends: charts_sql.GENRE_TRENDS,
    charts.next_track_transitions: charts_sql.NEXT_TRACK_TRANSITIONS,
    charts.track_skip_rates: charts_sql.TRACK_SKIP_RATES,
    crew.crew_greetings: crew_sql.CREW_GREETINGS,
    crew.crew_headcounts: crew_sql.CREW_HEADCOUNTS,
}

# Run the edge cases without auto-broadcast, to exercise large-table join strategies, and in a non-UTC time zone.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def results(request, spark, tmp_path_factory):
    """Yield the data directory and a future for each selected query."""
    dataset = request.param
    tables = make_edge_case_tables() if dataset == "odd" else {}
    data_dir = (
        sample_data_dir("sf0.001")
        if dataset == "sample"
        else write_tables(tmp_path_factory.mktemp(dataset), **tables)
    )
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [case["query"] for case in cases if case["results"] == dataset]
    with (
        settings(spark, NON_DEFAULT_SESSION_CONF if dataset == "odd" else {}),
        in_background(
            lambda query: query(spark, data_dir).toArrow(), selected_queries
        ) as futures,
    ):
        yield data_dir, futures


@pytest.mark.parametrize("query", DEFINITIONS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    assert_same_rows(futures[query].result(), run_sql(DEFINITIONS[query], data_dir))
