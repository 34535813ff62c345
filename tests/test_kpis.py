"""Tests for the KPI business rules, using cases small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    in_order,
    records,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tunemill.functions.measures import exact_seconds_per_listener
from tunemill.operators.enrich import enrich
from tunemill.operators.kpis import SIGNUP_DAY, genre_kpis, preaggregate_rows
from tunemill.plans.exploration import daily_genre_kpis_matched
from tunemill.plans.exploration_sql import MATCHED_KPIS
from tunemill.plans.kpis import daily_genre_kpis, hourly_genre_kpis
from tunemill.plans.kpis_sql import DAILY_GENRE_KPIS, HOURLY_GENRE_KPIS
from tunemill.sources.tables import read_listening_tables

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)

EXPECTED = in_order(
    [
        (
            FIRST,
            "pop",
            5,
            2,
            1_150_000,
            575.0,
            "Alpha, Beta, Delta, Gamma",
            "pop, rock",
        ),
        (FIRST, "rock", 1, 1, 60_000, 60.0, "Echo", "pop, rock"),
        (FIRST, None, 1, 1, None, None, None, "pop, rock"),
        (SECOND, "rock", 2, 1, 120_000, 120.0, "Echo", "rock"),
        (None, "rock", 1, 1, 60_000, 60.0, None, None),
        (None, "pop", 1, 0, 100_000, 100.0, None, None),
    ]
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    user_ids = [1, 2, 1, 1, 2, 1, 3, 3, 1, 9, None]
    track_ids = ["t1", "t5", "t2", "t3", "t4", "t6", "t6", "t6", "t9", "t6", "t1"]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        plays=records("user_id track_id", *zip(user_ids, track_ids)),
        listeners=records("user_id created_at", (1, FIRST), (2, FIRST), (3, SECOND)),
        songs=records(
            "track_id track_name track_genre duration_ms",
            ("t1", "Alpha", "pop", 100_000),
            ("t2", "Beta", "pop", 200_000),
            ("t3", "Gamma", "pop", 300_000),
            ("t4", "Delta", "pop", 400_000),
            ("t5", "Alpha", "pop", 150_000),
            ("t6", "Echo", "rock", 60_000),
        ),
    )


def compute_top_lists(spark, play_counts):
    """Return the top songs of genre 'g' and the top genres, given play counts keyed by (genre, song name)."""
    rows = [
        (FIRST, 1, "t", genre, name, 1)
        for (genre, name), plays in play_counts.items()
        for _ in range(plays)
    ]
    schema = "created_at date, user_id long, track_id string, track_genre string, track_name string, duration_ms long"
    kpis = genre_kpis(
        preaggregate_rows(spark.createDataFrame(rows, schema), SIGNUP_DAY), SIGNUP_DAY
    )
    return kpis.filter("track_genre = 'g'").select("top_3", "top_5_genres").first()


@pytest.fixture(params=[0, 10**9], ids=["counts multiplied", "rows joined"])
def either_plan(request, monkeypatch):
    monkeypatch.setattr("tunemill.operators.kpis.MAX_INFLATION", request.param)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (daily_genre_kpis, DAILY_GENRE_KPIS),
        (daily_genre_kpis_matched, MATCHED_KPIS),
        (hourly_genre_kpis, HOURLY_GENRE_KPIS),
    ],
    ids=["daily", "matched", "hourly"],
)
def test_both_plans_match_reference_sql_on_edge_cases(
    spark, tmp_path, either_plan, query, definition
):
    data_dir = write_tables(tmp_path, **make_edge_case_tables(seed=3))
    assert_same_rows(query(spark, data_dir), run_sql(definition, data_dir))


def test_high_fanout_join_is_counted_without_materializing_rows(spark, tmp_path):
    row = {
        "user_id": 1,
        "track_id": "t",
        "created_at": FIRST,
        "track_genre": "g",
        "track_name": "n",
        "duration_ms": 1,
    }
    data_dir = write_tables(
        tmp_path, plays=[row] * 3000, listeners=[row] * 3000, songs=[row] * 3000
    )
    assert collect_sorted_rows(daily_genre_kpis(spark, data_dir)) == [
        (FIRST, "g", 3000**3, 1, 3000**3, 27e6, "n", "g")
    ]


def test_daily_kpis_match_hand_computed_values(spark, data, either_plan):
    assert collect_sorted_rows(daily_genre_kpis(spark, data)) == EXPECTED


def test_kpis_from_enriched_rows_match_kpis_from_base_tables(spark, data):
    enriched = enrich(*read_listening_tables(spark, data))
    assert (
        collect_sorted_rows(
            genre_kpis(preaggregate_rows(enriched, SIGNUP_DAY), SIGNUP_DAY)
        )
        == EXPECTED
    )


def test_matched_kpis_do_not_count_unknown_songs_or_listeners(spark, data):
    rows = collect_sorted_rows(daily_genre_kpis_matched(spark, data))
    assert (FIRST, None, 0, 1, None, None, None, "pop| rock") in rows
    assert (None, "rock", 1, 0, 60_000, None, None, None) in rows


@pytest.mark.parametrize(
    ("plays", "expected"),
    [
        ({"d": 5, "c": 4, "b": 4, "a": 4}, "d, a, b, c"),
        ({"a": 5, "b": 5, "c": 5, "d": 4}, "a, b, c"),
        ({None: 9, "a": 3, "b": 2, "c": 1}, "a, b"),
        ({None: 1}, ""),
        ({"🎵": 1, "Ｋ": 1, "a": 1, "Z": 1}, "Z, a, Ｋ, 🎵"),
    ],
)
def test_top_songs_handle_ties_and_nulls(spark, plays, expected):
    assert (
        compute_top_lists(
            spark, {("g", name): count for name, count in plays.items()}
        ).top_3
        == expected
    )


@pytest.mark.parametrize(
    ("genres", "plays", "expected"),
    [
        ("abcdefg", [9, 8, 7, 6, 5, 5, 1], "a, b, c, d, e, f"),
        ([None, *"abcdg"], [9, 8, 7, 6, 5, 4], "a, b, c, d"),
    ],
)
def test_top_genres_handle_ties_and_nulls(spark, genres, plays, expected):
    assert (
        compute_top_lists(
            spark, {(genre, "song"): count for genre, count in zip(genres, plays)}
        ).top_5_genres
        == expected
    )


@pytest.mark.parametrize(
    ("total", "listeners", "expected"),
    [
        (1, 2000, "0.000001"),
        (-1, 2000, "-0.000001"),
        (2001, 2000, "0.001001"),
        (1, 2001, "0"),
        (7, 0, "0.007"),
    ],
)
def test_seconds_per_listener_rounds_half_away_from_zero(
    spark, total, listeners, expected
):
    kpis = spark.sql(
        f"SELECT {total}L AS total_listening_time, {listeners}L AS unique_listeners"
    )
    assert collect_sorted_rows(kpis.select(exact_seconds_per_listener())) == [
        (Decimal(expected),)
    ]
