"""PageRank centrality on the graph of track-to-track transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.adjacency import LINKS_PER_BLOCK, Adjacency
from tunemill.operators.codes import Codes
from tunemill.operators.sequences import track_transitions
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace


def pagerank(
    transitions: DataFrame,
    workspace: Workspace,
    iterations: int = 20,
    damping: float = 0.85,
    codes: Codes | None = None,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Compute weighted PageRank over ``transitions``, redistributing the scores of dangling nodes over all tracks.

    The edges are shuffled once, into an :class:`Adjacency`. Each iteration shuffles only scores, and writes them to
    shared storage. The dangling nodes' scores are summed during that write. If the tracks in ``transitions`` are
    already encoded with ``codes``, the result contains the decoded ids.
    """
    edges = transitions.selectExpr(
        "next_track_id AS node", "track_id AS neighbour", "transitions AS weight"
    )
    edges = workspace.materialize(edges)
    if codes is None:
        codes = Codes(
            edges.select("node").union(edges.select("neighbour")), "node", workspace
        )
        edges = codes.encode(edges, "node", "neighbour")
    incoming = edges.selectExpr(
        "node", "weight AS in_transitions", "0 AS out_transitions"
    )
    degree_aggs = [
        F.sum(name).alias(name) for name in ("in_transitions", "out_transitions")
    ]
    is_dangling = F.col("out_transitions") == 0
    tracks, metrics = workspace.materialize_measured(
        incoming.union(edges.select("neighbour", F.lit(0), "weight"))
        .groupBy("node")
        .agg(*degree_aggs),
        tracks=F.count("*"),
        dead_ends=F.count_if(is_dangling),
    )
    uniform_score = 1 / max(metrics["tracks"], 1)
    scores = tracks.withColumn("score", F.lit(uniform_score))
    dangling_mass = metrics["dead_ends"] * uniform_score

    contribution = F.when(is_dangling, 0.0).otherwise(
        F.col("score") / F.col("out_transitions")
    )
    dangling_mass_agg = F.coalesce(
        F.sum(F.when(is_dangling, F.col("score"))), F.lit(0.0)
    )
    with Adjacency(edges, links_per_block) as graph:
        for _ in range(iterations):
            contribution_sums = graph.sums(
                scores.withColumn("flow", contribution),
                ["flow"],
                carried=["out_transitions"],
            )
            score = (
                1 - damping + damping * dangling_mass
            ) * uniform_score + damping * F.col("flow")
            updated = contribution_sums.select(
                "node", "out_transitions", score.alias("score")
            )
            scores, metrics = workspace.materialize_measured(
                updated, stranded=dangling_mass_agg
            )
            dangling_mass = metrics["stranded"]
    ranked = tracks.join(scores.select("node", "score"), "node")
    return codes.decode(ranked, "node").withColumnRenamed("node", "track_id")


def track_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank ``score`` of every track that appears in a transition. Scores sum to 1."""
    plays = read_table(spark, data_dir, "plays")
    workspace = Workspace(spark, "pagerank")
    codes = Codes(plays, "track_id", workspace)
    return pagerank(track_transitions(plays, codes), workspace, codes=codes)
