"""Community detection for tracks that are played together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.adjacency import LINKS_PER_BLOCK, Adjacency, Block
from tunemill.operators.codes import Codes, with_ordinal
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.sequences import track_transitions
from tunemill.sources.tables import read_tables
from tunemill.sources.workspace import Workspace

# A pass is discarded unless its estimated modularity gain exceeds this fraction of the cumulative estimated gain.
MIN_RELATIVE_GAIN = 0.025

# Width of the bitmask of passes that a node skips. Within a level, the schedule repeats after this many passes.
_SCHEDULED_PASSES = 64

# Approximate number of edges that a task processes at a time when evaluating moves.
_LINKS_PER_SLICE = 250_000


def louvain(
    edges: DataFrame,
    workspace: Workspace,
    codes: Codes | None = None,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Run Louvain community detection and return each ``node`` with its ``degree`` and community ``label``.

    ``edges`` holds ``node``, ``neighbour`` and ``weight`` in both directions. This is a bulk-synchronous version of
    Blondel et al. (2008): nodes move to the neighbouring community with the highest modularity gain, then the
    communities become the nodes of a smaller graph. A level ends when a pass's estimated gain is too small, and the
    algorithm stops when that happens on a level's first pass. Termination is guaranteed because the cumulative gain
    is bounded and grows geometrically with each accepted pass.

    Each level's edges are shuffled once, into an :class:`Adjacency`; its passes shuffle only labels and volumes.
    If the endpoints of ``edges`` are already encoded with ``codes``, the result contains the decoded names.
    """
    if codes is None:
        edges = workspace.materialize(edges)
        codes = Codes(edges, "node", workspace)
        edges = codes.encode(edges, "node", "neighbour")
    edges, metrics = workspace.materialize_measured(edges, weight=F.sum("weight"))
    total_weight = metrics["weight"] or 1
    degrees, names = workspace.materialize_all(
        edges.groupBy("node").agg(F.sum("weight").alias("degree")),
        with_ordinal(codes.names.toDF("node", "name"), "name"),
    )
    members = degrees.withColumn("label", F.col("node"))
    # Within a level, labels are ordinals, so that ties between communities are broken by name.
    ordinal_to_node = names.select(
        F.col("ordinal").alias("node"), F.col("node").alias("label")
    )
    cumulative_gain, total_passes = 0.0, 0
    while True:
        singletons = degrees.join(names, "node").select(
            "node",
            "degree",
            F.col("ordinal").alias("label"),
            _skip_pass_mask(total_passes),
        )
        nodes = workspace.materialize(singletons)
        with Adjacency(edges, links_per_block) as graph:
            for pass_index in count():
                moves = _run_local_moving_pass(graph, nodes, total_weight, pass_index)
                updated_nodes, metrics = workspace.materialize_measured(
                    moves, gain=F.coalesce(F.sum("gain"), F.lit(0))
                )
                cumulative_gain += metrics["gain"]
                total_passes += 1
                if metrics["gain"] <= MIN_RELATIVE_GAIN * cumulative_gain:
                    break
                nodes = updated_nodes.drop("gain")
            if pass_index == 0:
                return codes.decode(
                    _relabel(members, codes.names.toDF("node", "label"), "label"),
                    "node",
                )
            nodes = workspace.materialize(
                _relabel(nodes.drop("rests"), ordinal_to_node, "label")
            )
            members, edges = workspace.materialize_all(
                _relabel(members, nodes, "label"), _inter_community_edges(graph, nodes)
            )
        degrees = nodes.groupBy(F.col("label").alias("node")).agg(
            F.sum("degree").alias("degree")
        )


def track_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community and catalogue genre of every track that appears in a transition.

    Genres do not affect the clustering. Each community is identified by its minimum track id.
    """
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    endpoints = ("track_id", "next_track_id")
    both_directions = F.array(
        *(
            F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
            for a, b in (endpoints, endpoints[::-1])
        )
    )
    workspace = Workspace(spark, "communities")
    codes = Codes(plays, "track_id", workspace)
    edges = track_transitions(plays, codes).select(
        F.inline(both_directions), F.col("transitions").alias("weight")
    )
    members = louvain(edges, workspace, codes).withColumnRenamed("node", "track_id")
    communities = members.groupBy("label").agg(
        F.min("track_id").alias("community"), F.count("*").alias("community_size")
    )
    genres = songs.groupBy("track_id").agg(F.min("track_genre").alias("track_genre"))
    return (
        join_dimension(members, communities, ["label"])
        .join(genres, "track_id", "left")
        .select("track_id", "degree", "track_genre", "community", "community_size")
    )


def _relabel(
    df: DataFrame, nodes: DataFrame, column: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace the node ids in ``column`` with their labels."""
    labels = nodes.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined = join_dimension(df, labels, [column], "inner", hot=hot_keys)
    return joined.withColumn(column, F.col("new_label")).drop("new_label")


def _skip_pass_mask(first_pass: int) -> Column:
    """Build a bitmask of the passes a node skips, starting at ``first_pass``, by hashing its ``name``."""
    skip_bit = f"bigint(pmod(xxhash64(name, {first_pass} + turn), 3) = 0)"
    pass_indices = f"sequence(0, {_SCHEDULED_PASSES - 1})"
    return F.expr(
        f"aggregate({pass_indices}, 0L, (bits, turn) -> bits | shiftleft({skip_bit}, turn)) AS rests"
    )


def _inter_community_edges(graph: Adjacency, nodes: DataFrame) -> DataFrame:
    """Sum the edge weights between different communities of ``nodes``."""

    def relabel_edges(block: Block) -> Iterator[dict[str, np.ndarray]]:
        labels = block.own("label")[np.searchsorted(block.own("node"), block.nodes)]
        src = labels.repeat(np.diff(block.bounds))
        dst = block.heard("label")[block.neighbours]
        is_cut_edge = src != dst
        yield {
            "node": src[is_cut_edge],
            "neighbour": dst[is_cut_edge],
            "weight": block.weights[is_cut_edge],
        }

    schema = (
        nodes.select("node", "label", "degree")
        .toDF("node", "neighbour", "weight")
        .schema
    )
    cut_edges = graph.gather(nodes, ["label"], ["label"], relabel_edges, schema)
    if graph.hubs:
        hub_edges = _relabel(
            _relabel(graph.hub_links, nodes, "node", graph.hot),
            nodes,
            "neighbour",
            graph.hot,
        )
        cut_edges = cut_edges.unionByName(
            hub_edges.filter("node != neighbour").select(cut_edges.columns)
        )
    return cut_edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _run_local_moving_pass(
    graph: Adjacency, nodes: DataFrame, total_weight: int, pass_index: int
) -> DataFrame:
    """Return ``nodes`` after one pass, with the estimated modularity ``gain`` of each node's best move.

    A third of the nodes skip each pass, since neighbours that all moved at once would oscillate between communities.
    Ties are broken in favour of the node's current community, then the highest label.
    """

    def find_best_moves(block: Block) -> Iterator[dict[str, np.ndarray]]:
        state = {
            name: block.own(name)
            for name in ("node", "degree", "label", "rests", "volume")
        }
        best_label = state["label"].copy()
        gain = np.zeros(len(state["node"]))
        labels, first_idx, community_idx = np.unique(
            block.heard("label"), return_index=True, return_inverse=True
        )
        volumes = block.heard("volume")[first_idx]
        node_positions = np.searchsorted(state["node"], block.nodes)
        slice_starts = np.searchsorted(
            block.bounds, np.arange(0, len(block.weights), _LINKS_PER_SLICE)
        )
        for start, stop in pairwise(np.unique([*slice_starts, len(node_positions)])):
            positions = node_positions[start:stop]
            edge_slice = slice(block.bounds[start], block.bounds[stop])
            key_offsets = np.arange(len(positions)).repeat(
                np.diff(block.bounds[start : stop + 1])
            ) * len(labels)
            pair_keys, pair_idx = np.unique(
                key_offsets + community_idx[block.neighbours[edge_slice]],
                return_inverse=True,
            )
            weight = np.bincount(pair_idx, block.weights[edge_slice])
            node_idx, candidate_idx = np.divmod(pair_keys, len(labels))
            degree = state["degree"][positions]
            starts = np.searchsorted(node_idx, np.arange(len(positions)))

            is_current = labels[candidate_idx] == state["label"][positions][node_idx]
            stay_gain = compute_modularity_gain(
                np.add.reduceat(weight * is_current, starts),
                degree,
                state["volume"][positions] - degree,
            )
            move_gain = np.where(
                is_current,
                -np.inf,
                compute_modularity_gain(
                    weight, degree[node_idx], volumes[candidate_idx]
                ),
            )
            max_gain = np.maximum.reduceat(move_gain, starts)
            best_idx = np.maximum.reduceat(
                np.where(move_gain == max_gain[node_idx], candidate_idx, 0), starts
            )
            best_label[positions] = np.where(
                max_gain > stay_gain, labels[best_idx], best_label[positions]
            )
            gain[positions] = np.maximum(max_gain - stay_gain, 0)
        yield {**state, "best": best_label, "gain": gain}

    def compute_modularity_gain(
        weight: np.ndarray | Column,
        degree: np.ndarray | Column,
        volume_without_node: np.ndarray | Column,
    ):
        return (
            2 * (weight - degree * (volume_without_node / total_weight)) / total_weight
        )

    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = join_dimension(nodes, volumes, ["label"], "inner")
    schema = nodes.withColumns(
        {"best": F.col("label"), "gain": F.lit(0.0)}
    ).schema.toNullable()
    moves = graph.gather(
        nodes_with_volume,
        ["label", "volume"],
        ["degree", "label", "rests", "volume"],
        find_best_moves,
        schema,
    )
    if graph.hubs:
        is_current = F.col("option") == F.col("label")
        degree = F.col("degree")
        candidate_gain = compute_modularity_gain(
            F.col("weight"),
            degree,
            F.col("volume") - F.when(is_current, degree).otherwise(0),
        )
        best = F.max(F.struct(candidate_gain.alias("worth"), is_current, "option"))
        hub_moves = (
            _hub_candidate_communities(graph, nodes, nodes_with_volume)
            .groupBy(nodes.columns)
            .agg(
                best["option"].alias("best"),
                (best["worth"] - F.max(F.when(is_current, candidate_gain))).alias(
                    "gain"
                ),
            )
        )
        moves = moves.unionByName(hub_moves)
    skips_pass = F.getbit("rests", F.lit(pass_index % _SCHEDULED_PASSES)) == 1
    return moves.withColumn(
        "label", F.when(skips_pass, F.col("label")).otherwise(F.col("best"))
    ).drop("best")


def _hub_candidate_communities(
    graph: Adjacency, nodes: DataFrame, nodes_with_volume: DataFrame
) -> DataFrame:
    """Return a row per hub and candidate community (``option``), with its ``volume`` and the edge ``weight`` to it."""
    neighbours = nodes_with_volume.select(
        F.col("node").alias("neighbour"), "label", "volume"
    )
    hub_edges = join_dimension(
        graph.hub_links,
        neighbours,
        ["neighbour"],
        "inner",
        hot=graph.hot,
        sized_like=nodes,
    )
    current = nodes_with_volume.filter(graph.is_hub).select(
        "node", "label", "volume", F.lit(0).alias("weight")
    )
    candidates = (
        hub_edges.select(current.columns)
        .union(current)
        .groupBy("node", F.col("label").alias("option"), "volume")
    )
    return candidates.agg(F.sum("weight").alias("weight")).join(
        F.broadcast(nodes.filter(graph.is_hub)), "node"
    )
