"""Tests that PageRank iterations shuffle scores rather than edges, and that hub handling does not change scores."""

from tests.costs import count_shuffled_rows, stages_run
from tests.support import assert_same_rows
from tunemill.graph.pagerank import pagerank
from tunemill.sources.workspace import Workspace


def test_edges_are_not_shuffled_in_every_iteration(spark):
    edges = spark.range(40_000).selectExpr(
        "id div 200 AS track_id", "id % 200 AS next_track_id", "1L AS transitions"
    )
    with stages_run(spark) as stages:
        assert pagerank(edges, Workspace(spark, "test"), iterations=3).count() == 200
    assert count_shuffled_rows(stages) < 1.5 * 40_000


def test_scores_are_unchanged_when_hub_exceeds_block_size(spark):
    rows = [
        *((leaf, "hit", 2) for leaf in "abcde"),
        ("hit", "a", 1),
        ("hit", "end", 3),
        ("b", "c", 1),
    ]
    edges = spark.createDataFrame(
        rows, "track_id string, next_track_id string, transitions long"
    )
    workspace = Workspace(spark, "test")
    assert_same_rows(
        pagerank(edges, workspace, 2, links_per_block=3), pagerank(edges, workspace, 2)
    )
