"""Louvain community detection shuffles labels instead of edges and assigns hubs the same way as other nodes."""

from tests.costs import count_shuffled_rows, stages_run
from tests.support import assert_same_rows
from tunemill.graph.communities import louvain
from tunemill.sources.workspace import Workspace


def make_clique_edges(spark, size):
    endpoint_exprs = (
        f"id div {size} AS node",
        f"id div {size * size} * {size} + id % {size} AS neighbour",
    )
    return (
        spark.range(2 * size * size)
        .selectExpr(*endpoint_exprs, "1L AS weight")
        .filter("node != neighbour")
    )


def test_edges_are_not_shuffled_in_every_iteration(spark):
    with stages_run(spark) as stages:
        assignments = louvain(
            make_clique_edges(spark, 200), Workspace(spark, "test")
        ).collect()
    assert (
        len({row.label for row in assignments})
        == len({(row.node // 200, row.label) for row in assignments})
        == 2
    )
    assert count_shuffled_rows(stages) < 2 * (2 * 200 * 199)


def test_communities_are_unchanged_when_hub_exceeds_block_size(spark, monkeypatch):
    star_df = spark.range(1, 8).selectExpr(
        "-1L AS node", "id AS neighbour", "1L AS weight"
    )
    edges_df = (
        make_clique_edges(spark, 4)
        .union(star_df)
        .union(star_df.select("neighbour", "node", "weight"))
        .coalesce(1)
    )
    workspace = Workspace(spark, "test")
    expected_df = louvain(edges_df, workspace)
    monkeypatch.setattr("tunemill.graph.communities._LINKS_PER_SLICE", 5)
    assert_same_rows(louvain(edges_df, workspace, links_per_block=6), expected_df)
