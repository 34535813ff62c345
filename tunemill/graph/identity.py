"""Entity resolution for track ids that refer to the same song across re-releases and renames."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import select_non_null
from tunemill.operators.joins import join_dimension
from tunemill.sources.tables import read_tables
from tunemill.sources.workspace import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` in the two-column edge list ``links`` to its ``root``, the component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains halve with every pass and the number of edges never grows.
    """
    src, dst = links.columns
    edges = links.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = workspace.materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = workspace.materialize(
            _small_star(workspace.materialize(_large_star(edges)))
        )
    return edges


def same_song_links(songs: DataFrame) -> DataFrame:
    """Link tracks with the same name and artists, ignoring leading and trailing spaces and ASCII case.

    Each track is linked only to its group's minimum track id, which connects the group without generating all pairs.
    """
    match_keys = ["track_name", "artists"]
    normalised_cols = (
        F.translate(F.trim(name), ascii_uppercase, ascii_lowercase).alias(name)
        for name in match_keys
    )
    tracks = songs.select("track_id", *normalised_cols).filter(
        "track_id IS NOT NULL AND track_name != '' AND artists != ''"
    )
    groups = tracks.groupBy(*match_keys).agg(
        F.min("track_id").alias("first"), F.max("track_id").alias("last")
    )
    return join_dimension(
        tracks, groups.filter("first != last"), match_keys, "inner"
    ).select("track_id", "first")


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalogue track with its group's ``song_key`` and the track and group play counts."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    workspace = Workspace(spark, "song-identity")
    roots = connected_components(same_song_links(songs), workspace).withColumnRenamed(
        "node", "track_id"
    )
    tracks = workspace.materialize(
        select_non_null(songs, "track_id")
        .distinct()
        .join(roots, "track_id", "left")
        .join(
            plays.groupBy("track_id").agg(F.count("*").alias("track_plays")),
            "track_id",
            "left",
        )
        .select(
            "track_id", F.coalesce("root", "track_id").alias("song_key"), "track_plays"
        )
        .fillna(0)
    )
    groups = tracks.groupBy("song_key").agg(
        F.count("*").alias("group_size"), F.sum("track_plays").alias("group_plays")
    )
    joined = join_dimension(tracks, groups, ["song_key"])
    return joined.select(
        "track_id", "song_key", "group_size", "track_plays", "group_plays"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_dimension(edges, min_by_root, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = join_dimension(edges, _min_neighbours(edges), ["node"], "inner")
    return edges_with_min.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    has_extra_edges = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
