"""Predict genres for played tracks that are not yet labelled in the catalogue."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.operators.codes import Codes
from tunemill.operators.enrich import track_genres
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.sequences import track_transitions
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

LABELS_KNOWN_BEFORE = datetime(2025, 2, 1, tzinfo=timezone.utc)


def predict_genres(
    plays: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return a ``predicted_genre`` and ``confidence`` for each played track with no genre in ``labels``.

    Combines two equally weighted signals: the other genres played by the track's listeners, and the genres played
    immediately before and after it. Tracks with neither signal fall back to the most common genre, with confidence 0.
    """
    codes = Codes(plays, "track_id", workspace)
    distinct_pairs = codes.encode(
        plays.filter(present("track_id")).select("user_id", "track_id"), "track_id"
    ).distinct()
    user_tracks, transitions = workspace.materialize_all(
        distinct_pairs, track_transitions(plays, codes)
    )
    listener_counts = codes.decode(
        user_tracks.groupBy("track_id").agg(F.count("user_id").alias("listener_count")),
        "track_id",
    )
    tracks = workspace.materialize(
        codes.encode(listener_counts.join(labels, "track_id", "left"), "track_id")
    )
    unlabelled = tracks.filter(F.col("track_genre").isNull()).select(
        "track_id", "listener_count"
    )
    # Down-weight popular tracks, which are a weak signal of listener preference.
    vote_weight = 1 / F.sqrt(F.col("listener_count") + 1)
    labelled = tracks.filter(present("track_genre")).select(
        "track_id", "track_genre", vote_weight.alias("vote")
    )

    votes = _listener_votes(user_tracks, labelled, unlabelled).union(
        _neighbour_votes(transitions, labelled, unlabelled)
    )
    top_genres = (
        _normalise_votes(votes, "track_id")
        .groupBy("track_id")
        .agg(F.max(F.struct("vote", "track_genre")).alias("winner"))
    )
    fallback_genre = (
        labels.groupBy("track_genre")
        .count()
        .orderBy(F.desc("count"), "track_genre")
        .limit(1)
        .drop("count")
    )
    return codes.decode(
        unlabelled.join(top_genres, "track_id", "left"), "track_id"
    ).select(
        *unlabelled.columns,
        F.coalesce("winner.track_genre", fallback_genre.scalar()).alias(
            "predicted_genre"
        ),
        F.coalesce("winner.vote", F.lit(0.0)).alias("confidence"),
    )


def missing_genre_prediction(
    spark: SparkSession, data_dir: str, known_before: datetime = LABELS_KNOWN_BEFORE
) -> DataFrame:
    """Predict genres from the catalogue as of ``known_before``, and include later labels for comparison."""
    plays = read_table(spark, data_dir, "plays")
    songs = read_table(spark, data_dir, "songs")
    is_before_cutoff = F.col("landed_at") < known_before
    predictions = predict_genres(
        plays, track_genres(songs.filter(is_before_cutoff)), Workspace(spark, "genres")
    )
    later_labels = (
        songs.filter(~is_before_cutoff)
        .groupBy("track_id")
        .agg(F.min("track_genre").alias("later_genre"))
    )
    return predictions.join(later_labels, "track_id", "left").select(
        "track_id", "listener_count", "later_genre", "predicted_genre", "confidence"
    )


def _normalise_votes(votes: DataFrame, key: str) -> DataFrame:
    """Normalise genre votes to sum to 1 per ``key``. Aggregating first limits each window to one row per genre."""
    totals = votes.groupBy(key, "track_genre").agg(F.sum("vote").alias("vote"))
    return totals.withColumn(
        "vote", F.col("vote") / F.sum("vote").over(Window.partitionBy(key))
    )


def _listener_votes(
    user_tracks: DataFrame, labelled: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    hot_keys = HotKeys(user_tracks, ["track_id"], ["user_id"])
    valid_pairs = user_tracks.filter(present("user_id"))
    user_genre_shares = _normalise_votes(
        join_dimension(valid_pairs, labelled, ["track_id"], "inner", hot=hot_keys),
        "user_id",
    )
    unlabelled_pairs = join_dimension(
        valid_pairs, unlabelled, ["track_id"], "semi", hot=hot_keys
    )
    return _normalise_votes(
        join_dimension(
            unlabelled_pairs, user_genre_shares, ["user_id"], "inner", hot=hot_keys
        ),
        "track_id",
    )


def _neighbour_votes(
    transitions: DataFrame, labelled: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    bidirectional_edges = transitions.union(
        transitions.select("next_track_id", "track_id", "transitions")
    )
    hot_keys = HotKeys(bidirectional_edges, ["track_id"], ["next_track_id"])
    unlabelled_edges = join_dimension(
        bidirectional_edges, unlabelled, ["track_id"], "semi", hot=hot_keys
    )
    neighbour_labels = labelled.withColumnRenamed("track_id", "next_track_id")
    votes = join_dimension(
        unlabelled_edges, neighbour_labels, ["next_track_id"], "inner", hot=hot_keys
    )
    return _normalise_votes(
        votes.withColumn("vote", F.col("vote") * F.col("transitions")), "track_id"
    )
