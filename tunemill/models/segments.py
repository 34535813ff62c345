"""Cluster listeners into taste segments by genre distribution."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.models.training import with_segment
from tunemill.operators.enrich import listener_genre_plays
from tunemill.sources.tables import read_tables
from tunemill.sources.workspace import Workspace


def listener_taste_segments(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Run k-means on genre shares and return each listener's ``segment`` and ``distance`` to its centroid."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    workspace = Workspace(spark, "segments")
    play_counts, metrics = workspace.materialize_measured(
        listener_genre_plays(plays, songs), genres=F.collect_set("track_genre")
    )
    features = workspace.materialize(
        _genre_shares(play_counts, sorted(metrics["genres"]))
    )

    assignments = with_segment(
        features, "user_id", segments if metrics["genres"] else 0, max_iterations=100
    )
    mean_vector = vector_to_array(Summarizer.mean(array_to_vector(F.col("vector"))))
    # Safe to broadcast: one row per segment.
    centroids = F.broadcast(
        assignments.groupBy("segment").agg(mean_vector.alias("centre"))
    )
    squared_diffs = F.zip_with("vector", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "segment").select(
        "user_id", "genre_plays", "segment", distance.alias("distance")
    )


def _genre_shares(play_counts: DataFrame, genres: list[str]) -> DataFrame:
    """Return each listener's total ``genre_plays`` and a ``vector`` of genre shares in the order of ``genres``."""
    plays_per_listener = play_counts.groupBy("user_id").agg(
        F.sum("plays").alias("genre_plays"),
        F.map_from_entries(F.collect_list(F.struct("track_genre", "plays"))).alias(
            "mix"
        ),
    )
    shares = F.transform(
        F.lit(genres).cast("array<string>"),
        lambda genre: F.coalesce(F.try_element_at("mix", genre), F.lit(0))
        / F.col("genre_plays"),
    )
    return plays_per_listener.select("user_id", "genre_plays", shares.alias("vector"))
