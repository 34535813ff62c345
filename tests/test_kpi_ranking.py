"""Tests that KPI ranking prunes songs that cannot reach the top ranks before the second shuffle."""

from tests.costs import count_shuffled_rows, stages_run
from tunemill.operators.kpis import SIGNUP_DAY, genre_kpis


def test_only_top_song_candidates_are_reshuffled(spark):
    group_exprs = ("DATE '2025-01-01' AS created_date", "'pop' AS track_genre")
    preaggregated = spark.range(5000).selectExpr(
        *group_exprs,
        "string(id) AS track_name",
        "id % 10 AS user_id",
        "id AS listens",
        "1L AS listening_ms"
    )
    with stages_run(spark) as stages:
        (row,) = genre_kpis(preaggregated, SIGNUP_DAY).collect()
    assert (row.top_3, row.unique_listeners, row.total_listening_time) == (
        "4999, 4998, 4997",
        10,
        5000,
    )
    assert count_shuffled_rows(stages) < 1.5 * 5000
