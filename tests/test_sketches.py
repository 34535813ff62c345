"""Tests that sketch estimates stay within their documented error bounds."""

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    collect_sorted_rows,
    run_sql,
    sample_data_dir,
    fetch_one_row,
    write_tables,
)
from tunemill.plans import sketches
from tunemill.plans.audience_sql import WITH_GENRE_PLAYS


@pytest.fixture(params=["sample", "odd"])
def data(request, tmp_path):
    return (
        sample_data_dir("sf0.01")
        if request.param == "sample"
        else write_tables(tmp_path, **make_edge_case_tables())
    )


def assert_close_estimates(estimates, exact_sql, join_keys, data_dir):
    accuracy = fetch_one_row(
        f"""SELECT count(*) FILTER (exact IS NULL OR approx_listeners IS NULL) AS unmatched,
                   avg((abs(approx_listeners - exact) <= greatest(0.05 * exact, 2))::int) AS near,
                   bool_and(abs(approx_listeners - exact) <= greatest(0.15 * exact, 5)) AS none_far
            FROM estimates e FULL JOIN ({exact_sql}) x
            ON {" AND ".join(f"e.{key} IS NOT DISTINCT FROM x.{key}" for key in join_keys)}""",
        data_dir,
        estimates=estimates.toArrow(),
    )
    assert (
        accuracy["unmatched"] == 0 and accuracy["near"] >= 0.95 and accuracy["none_far"]
    )


def test_daily_listener_estimates_are_within_tolerance(spark, data):
    exact_sql = f"""{WITH_GENRE_PLAYS}
        SELECT listen_time::date AS listen_date, track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS exact
        FROM genre_play WHERE listen_time IS NOT NULL GROUP BY ALL"""
    join_keys = ["listen_date", "track_genre", "listen_count"]
    assert_close_estimates(
        sketches.approx_unique_listeners(spark, data), exact_sql, join_keys, data
    )


def test_merged_sketches_do_not_double_count_listeners(spark, data):
    exact_sql = f"""{WITH_GENRE_PLAYS}
        SELECT period, period_start, track_genre, count(DISTINCT listen_time::date) AS active_days,
               count(DISTINCT user_id) AS exact
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS period,
                     unnest([date_trunc('week', listen_time), date_trunc('month', listen_time), NULL])::date
                         AS period_start
              FROM genre_play WHERE listen_time IS NOT NULL AND user_id IS NOT NULL) GROUP BY ALL"""
    join_keys = ["period", "period_start", "track_genre", "active_days"]
    assert_close_estimates(
        sketches.listener_sketch_rollup(spark, data), exact_sql, join_keys, data
    )


def test_quantiles_are_observed_totals_within_rank_error(spark, data):
    totals = run_sql(
        """SELECT track_genre, list(total ORDER BY total)
           FROM (SELECT track_genre, user_id, sum(duration_ms)::bigint AS total FROM plays JOIN songs USING (track_id)
                 WHERE user_id IS NOT NULL AND track_genre IS NOT NULL AND duration_ms IS NOT NULL GROUP BY ALL)
           GROUP BY 1""",
        data,
    )
    actual = collect_sorted_rows(sketches.approx_listening_time_quantiles(spark, data))
    for (genre, values), (actual_genre, count, *quantiles) in zip(
        collect_sorted_rows(totals), actual, strict=True
    ):
        assert (actual_genre, count) == (genre, len(values)) and quantiles == sorted(
            quantiles
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    play_counts = {
        "hit": 30_000,
        "borderline": 201,
        "too rare": 99,
        **{f"rare {i}": 1 for i in range(69_700)},
    }
    plays = [
        {"track_id": track}
        for track, count in play_counts.items()
        for _ in range(count)
    ] + [{}] * 10
    actual = collect_sorted_rows(
        sketches.approx_heavy_tracks(spark, write_tables(tmp_path, plays=plays))
    )
    assert [(track, total) for track, _, total in actual] == [
        ("borderline", 100_000),
        ("hit", 100_000),
    ]
    assert all(
        abs(estimate - play_counts[track]) <= 100 for track, estimate, _ in actual
    )


@pytest.mark.parametrize(
    "query",
    [
        sketches.approx_unique_listeners,
        sketches.listener_sketch_rollup,
        sketches.approx_listening_time_quantiles,
        sketches.approx_heavy_tracks,
    ],
)
def test_empty_input_returns_no_estimates(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).isEmpty()
