"""Check reports against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    in_background,
    in_order,
    records,
    collect_sorted_rows,
    utc,
    write_tables,
)
from tunemill.graph.pagerank import track_pagerank
from tunemill.plans import audience, charts, exploration, kpis, quality

# Start dates (Mondays) of two consecutive weeks.
W1, W2 = date(2025, 1, 6), date(2025, 1, 13)

TABLES = {
    "plays": records(
        "user_id track_id listen_time source_file landed_at",
        (1, "a", utc("2025-01-06 10:00:00"), "first", utc("2025-01-06 11:00")),
        (1, "b", utc("2025-01-06 10:00:10"), "first", utc("2025-01-06 11:00")),
        (1, "a", utc("2025-01-06 10:01:00"), "first", utc("2025-01-06 11:00")),
        (2, "a", utc("2025-01-13 23:00:00"), "second", utc("2025-01-14 00:00")),
        (2, "a", utc("2025-01-13 23:00:00"), "again", utc("2025-01-14 01:00")),
    ),
    "listeners": records(
        "user_id user_age user_country created_at landed_at",
        (1, 25, "SE", W1, utc("2025-01-06 10:00:10")),
        (2, 200, "SE", W1, utc("2025-01-01")),
        (3, 30, "NO", W1, utc("2025-01-01")),
        (3, 30, "NO", W1, utc("2025-01-02")),
        (3, 31, "NO", W1, utc("2025-01-03")),
    ),
    "songs": records(
        "id track_id artists track_name duration_ms explicit track_genre",
        (1, "a", "Ann; Bo", "A", 100_000, False, "pop"),
        (9, "b", "Bo", "B", 200_000, True, "rock"),
    ),
    "kpi_store": records(
        "date track_genre listen_count unique_listeners total_listening_time avg_listening_time_per_user "
        "top_3_songs top_5_genres",
        ("2025-01-06", "pop", 4, 2, 3000, Decimal("1.5"), "A", "pop"),
        ("2025-01-07", "pop", 1, 2, 3000, Decimal(1500), "A", "pop"),
        ("2025-01-07", "rock", 1, 1, 1000, Decimal(1), "B", "rock"),
        ("None", "pop", 1, 1, None, Decimal(1), "", "pop"),
    ),
}

# Maps each query to the columns to compare and the expected rows.
EXPECTED = {
    audience.rolling_active_listeners: (
        "*",
        [(W1, 1, 1, 1, 1, 1.0), (W2, 1, 1, 2, 1, 0.5)],
    ),
    audience.signup_cohort_retention: (
        "*",
        [(W1, 0, 3, 1, 1 / 3), (W1, 1, 3, 1, 1 / 3)],
    ),
    audience.listener_engagement: (
        "*",
        [(1, 3, 2, 400_000, 1, 1, "pop"), (2, 2, 1, 200_000, 1, 1, "pop")],
    ),
    audience.genre_audience_overlap: ("*", [("pop", "rock", 2, 1, 1, 0.5)]),
    audience.listener_profile_history: (
        "user_id version user_age valid_to is_current",
        [
            (1, 1, 25, None, True),
            (2, 1, 200, None, True),
            (3, 1, 30, datetime(2025, 1, 3), False),
            (3, 2, 31, None, True),
        ],
    ),
    audience.plays_with_profile_as_of: (
        "track_id user_age",
        [("a", None), ("b", 25), ("a", 25), ("a", 200), ("a", 200)],
    ),
    charts.weekly_top_artists: (
        "*",
        [
            (W1, "Ann", 2, 1, 1, 2),
            (W1, "Bo", 3, 1, 2, 1),
            (W2, "Ann", 2, 1, 1, 1),
            (W2, "Bo", 2, 1, 1, 1),
        ],
    ),
    charts.weekly_track_chart: (
        "*",
        [
            (W1, "a", 2, 1, None, 1, 1),
            (W1, "b", 1, 2, None, 1, 2),
            (W2, "a", 2, 1, 1, 2, 1),
        ],
    ),
    charts.genre_trends: (
        "*",
        [
            (W1, "pop", 2, 2 / 3, None, None, 2),
            (W1, "rock", 1, 1 / 3, None, None, 1),
            (W2, "pop", 2, 1.0, 2 / 3, 1.5, 0),
        ],
    ),
    charts.next_track_transitions: (
        "*",
        [("a", 1, "b", 1, 1.0), ("b", 1, "a", 1, 1.0)],
    ),
    charts.track_skip_rates: (
        "*",
        [
            ("a", 100_000, 3, 1, 210_000, 1 / 3, 0.7),
            ("b", 200_000, 1, 0, 50_000, 0.0, 0.25),
        ],
    ),
    track_pagerank: ("*", [("a", 1, 1, 0.5), ("b", 1, 1, 0.5)]),
    kpis.genre_kpi_rollup: (
        "period_start track_genre listen_count unique_listeners avg_listening_time_per_user",
        [
            *(
                (W1, *rest)
                for rest in [
                    ("pop", 2, 1, 200.0),
                    ("rock", 1, 1, 200.0),
                    (None, 3, 1, 400.0),
                ]
            ),
            *((W2, genre, 2, 1, 200.0) for genre in ("pop", None)),
            *(
                (period_start, *rest)
                for period_start in (date(2025, 1, 1), None)
                for rest in [
                    ("pop", 4, 2, 200.0),
                    ("rock", 1, 1, 200.0),
                    (None, 5, 2, 300.0),
                ]
            ),
        ],
    ),
    kpis.audience_kpi_cube: (
        "level user_country age_band track_genre listen_count unique_listeners explicit_share",
        [
            (country_level + level, country, *rest)
            for country_level, country in ((0, "SE"), (4, None))
            for level, *rest in [
                (0, 20, "pop", 2, 1, 0.0),
                (0, 20, "rock", 1, 1, 1.0),
                (0, None, "pop", 2, 1, 0.0),
                (1, 20, None, 3, 1, 1 / 3),
                (1, None, None, 2, 1, 0.0),
                (2, None, "pop", 4, 2, 0.0),
                (2, None, "rock", 1, 1, 1.0),
                (3, None, None, 5, 2, 0.2),
            ]
        ],
    ),
    quality.late_arrival_report: (
        "*",
        [
            (W1, 1, 3, 1, 0, 0, 3590, 3600, 3600),
            (date(2025, 1, 14), 2, 2, 1, 2, 0, 3600, 7200, 7200),
        ],
    ),
    quality.resent_play_files: (
        "source_file play_count original_file",
        [("again", 1, "second")],
    ),
    quality.kpi_store_audit: (
        "*",
        [
            *(
                ("2025-01-07", "pop", rule)
                for rule in ("listeners_exceed_listens", "wrong_average")
            ),
            *(("2025-01-07", genre, "genre_list_differs") for genre in ("pop", "rock")),
            *(
                ("None", "pop", rule)
                for rule in ("bad_date", "bad_measure", "empty_list")
            ),
        ],
    ),
    exploration.song_users_plays_join: (
        "track_id user_id track_id_1",
        [("a", 1, "a"), ("a", 1, "a"), ("a", 1, "b"), ("b", None, None)],
    ),
    exploration.daily_genre_kpis_song_driven: (
        "*",
        [
            (W1, "pop", 3, 1, 300_000, 300.0, "A", "pop"),
            (None, "rock", 1, 0, 200_000, None, None, None),
        ],
    ),
    exploration.avg_millis_per_user: ("*", [("pop", W1, 300_000, 1, 300_000.0)]),
    exploration.top_songs_by_distinct_tracks: (
        "*",
        [(W1, "A", "pop", 1, 1), (None, "B", "rock", 1, 1)],
    ),
    exploration.top_genres_by_distinct_tracks: (
        "*",
        [(W1, "pop", 1, 1), (None, "rock", 1, 1)],
    ),
}


def round_rows(rows):
    return in_order(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    with in_background(
        lambda query: collect_sorted_rows(
            query(spark, data_dir).select(EXPECTED[query][0].split())
        ),
        EXPECTED,
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_expected_rows(results, query):
    assert round_rows(results[query].result()) == round_rows(EXPECTED[query][1])


def test_deduplicated_kpis_match_production_for_unique_rows_with_null_keys(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        plays=records("user_id track_id", (1, "a"), (None, "a"), (1, None)),
        listeners=records("user_id created_at", (1, W1), (None, W2)),
        songs=records(
            "track_id track_genre duration_ms", ("a", "pop", 5), (None, "rock", 7)
        ),
    )
    actual = collect_sorted_rows(kpis.daily_genre_kpis_deduplicated(spark, data_dir))
    assert actual == collect_sorted_rows(kpis.daily_genre_kpis(spark, data_dir))
    assert {row[:2] for row in actual} == {(W1, "pop"), (W2, "pop"), (W1, "rock")}


def test_as_of_join_handles_rapid_profile_updates(spark, tmp_path):
    profile_updates = [
        (1, second, utc(f"2025-01-06 10:00:{second:02}")) for second in range(1, 60)
    ]
    age_by_time = {
        "2025-01-06 10:00": None,
        "2025-01-06 10:00:07": 7,
        "2025-01-06 10:00:30.5": 30,
        "2025-02-01": 59,
    }
    plays = [
        *((1, time, utc(time)) for time in age_by_time),
        (1, "untimed", None),
        (2, "other", utc("2025-02-01")),
    ]
    data_dir = write_tables(
        tmp_path,
        listeners=records(
            "user_id user_age landed_at",
            *profile_updates,
            (1, 99, utc("2025-03-01")),
            (2, 2, utc("2025-01-01")),
        ),
        plays=records("user_id track_id listen_time", *plays),
    )
    actual = collect_sorted_rows(
        audience.plays_with_profile_as_of(spark, data_dir).select(
            "track_id", "user_age"
        )
    )
    assert actual == in_order([*age_by_time.items(), ("untimed", None), ("other", 2)])
