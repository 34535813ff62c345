"""Enrich plays with listener and song attributes.

Dimensions are not deduplicated: a key that occurs twice produces two rows for each matching play.
"""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.conditions import select_non_null, present
from tunemill.operators.joins import (
    MAX_HOT_KEYS,
    HotKeys,
    lookup_factor_by_hash,
    fits_broadcast,
    join_dimension,
    estimate_fanout_partitions,
)
from tunemill.operators.packs import (
    join_in_compressed_batches,
    sum_in_compressed_batches,
)

# Aliases for the play-side join keys when the output also includes the dimension keys.
PLAY_KEYS = {"user_id": "user_id_1", "track_id": "track_id_1"}

# A few duplicates per dimension key are expected because records can be redelivered.
MAX_IGNORED_DUPLICATES = 8


def enrich(
    plays: DataFrame, listeners: DataFrame, songs: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join plays to listeners and songs using the production join semantics.

    The joins are null-safe and keep the play-side keys, so unmatched listeners and tracks are still counted.
    Undeclared columns present on both sides are suffixed with ``_x`` (left) and ``_y`` (right).
    Pass ``hot`` to detect hot keys from another DataFrame when ``plays`` is expensive to compute.
    """
    hot = hot or HotKeys(plays, ["user_id"], ["track_id"])
    enriched, declared_cols = plays, set(schemas.PLAY_SCHEMA)
    for dimension, key, dimension_schema in (
        (listeners, "user_id", schemas.LISTENER_SCHEMA),
        (songs, "track_id", schemas.SONG_SCHEMA),
    ):
        conflicts = (
            {name.lower() for name in enriched.columns}
            & {name.lower() for name in dimension.columns}
        ) - {key}
        existing_cols = {name.lower() for name in enriched.columns + dimension.columns}
        left = _suffix_conflicting_columns(
            enriched, conflicts, declared_cols, "_x", existing_cols
        )
        right = _suffix_conflicting_columns(
            dimension, conflicts, set(dimension_schema), "_y", existing_cols
        )
        enriched = join_dimension(left, right, [key], null_safe=True, hot=hot)
        declared_cols |= set(dimension_schema)
    return enriched


def enrich_with_join_keys(
    plays: DataFrame, listeners: DataFrame, songs: DataFrame
) -> DataFrame:
    """Enrich plays, keeping both sides' join keys. ``user_id`` and ``track_id`` are null when unmatched.

    The play-side keys are renamed to ``user_id_1`` and ``track_id_1``. Null keys never match.
    """
    enriched = plays.withColumnsRenamed(PLAY_KEYS)
    hot_keys = HotKeys(enriched, ["user_id_1"], ["track_id_1"])
    for dimension, key in ((listeners, "user_id"), (songs, "track_id")):
        enriched = join_dimension(
            enriched,
            dimension.withColumn(PLAY_KEYS[key], F.col(key)),
            [PLAY_KEYS[key]],
            hot=hot_keys,
        )
    return enriched


def songs_with_listeners(
    songs: DataFrame, listeners: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join songs to listeners, matching the song's entry number ``id`` to ``user_id``."""
    return join_dimension(
        songs, listeners.withColumn("id", F.col("user_id")), ["id"], hot=hot
    )


def songs_with_listeners_and_plays(
    songs: DataFrame, listeners: DataFrame, plays: DataFrame
) -> DataFrame:
    """Extend :func:`songs_with_listeners` with each user's plays, keeping songs that match no plays.

    A left join with plays on the right could neither broadcast the songs nor salt a skewed user ID.
    Instead, inner join with plays as the fact table, then union the unmatched songs.
    """
    keyed_plays = plays.withColumnsRenamed(PLAY_KEYS).withColumn(
        "id", F.col("user_id_1")
    )
    hot_keys = HotKeys(keyed_plays, ["id"])
    matched = join_dimension(keyed_plays, songs, ["id"], "inner", hot=hot_keys)
    unmatched = join_dimension(
        songs, keyed_plays.select("id").distinct(), ["id"], "anti"
    )
    songs_with_plays = unmatched.unionByName(matched, allowMissingColumns=True)
    joined = songs_with_listeners(songs_with_plays, listeners, hot_keys)
    return joined.select(
        *songs.columns, *listeners.columns, *keyed_plays.drop("id").columns
    )


def estimate_join_fanout(
    plays: DataFrame, listeners: DataFrame, songs: DataFrame
) -> float:
    """Estimate the fan-out factor that heavily duplicated dimension keys would cause in :func:`enrich`.

    Scans the plays only if such keys exist. Returns infinity if there are more than ``MAX_HOT_KEYS`` of them.
    """
    dimensions = {"user_id": listeners, "track_id": songs}
    hashed_keys = (
        df.select(F.lit(key).alias("key"), F.xxhash64(key).alias("hash"))
        for key, df in dimensions.items()
    )
    key_counts = reduce(DataFrame.union, hashed_keys).groupBy("key", "hash").count()
    duplicates = (
        key_counts.filter(F.col("count") > MAX_IGNORED_DUPLICATES)
        .orderBy("hash")
        .take(MAX_HOT_KEYS + 1)
    )
    if not duplicates or len(duplicates) > MAX_HOT_KEYS:
        return inf if duplicates else 1.0
    user_fanout, track_fanout = (
        lookup_factor_by_hash(
            [key],
            {
                key_hash: count
                for key_col, key_hash, count in duplicates
                if key_col == key
            },
        )
        for key in dimensions
    )
    return plays.agg(F.avg(user_fanout.cast("double") * track_fanout)).first()[0] or 1.0


def listener_weights(listeners: DataFrame, *attributes: Column | str) -> DataFrame:
    """Count listener rows as ``profiles``, grouped by ``user_id`` and ``attributes``.

    Aggregations multiply by these weights instead of joining every duplicate row.
    """
    return listeners.groupBy("user_id", *attributes).agg(F.count("*").alias("profiles"))


def song_weights(songs: DataFrame, *attributes: Column | str) -> DataFrame:
    """Count song rows as ``entries`` and sum ``duration_ms``, grouped by ``track_id`` and ``attributes``."""
    return songs.groupBy("track_id", *attributes).agg(
        F.count("*").alias("entries"), F.sum("duration_ms").alias("duration_ms")
    )


def select_with_play_count(plays: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and add a ``plays`` count of 1 so that identical rows can be pre-aggregated."""
    return plays.select(*columns, F.lit(1).cast("bigint").alias("plays"))


def track_genres(songs: DataFrame) -> DataFrame:
    """Return the distinct (``track_id``, ``track_genre``) pairs where both values are non-null."""
    return select_non_null(songs, "track_id", "track_genre").distinct()


def plays_by_genre(
    plays: DataFrame, songs: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per play and track genre, with ``columns`` and an additive ``plays`` count."""
    facts = plays.select("track_id", *columns)
    by_genre = select_with_play_count(
        join_in_compressed_batches(facts, track_genres(songs), "track_id"), "*"
    )
    return by_genre.select(*facts.drop("track_id").columns, "plays", "track_genre")


def listener_genre_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count ``plays`` per non-null ``user_id`` and ``track_genre``.

    With a broadcast join, a listener's sessions stay co-located, so map-side aggregation combines most rows. It is
    far less effective once plays are partitioned by track, so in that case they are shuffled in compressed batches.
    """
    by_genre = plays_by_genre(plays.filter(present("user_id")), songs, "user_id")
    if fits_broadcast(track_genres(songs)):
        return by_genre.groupBy("user_id", "track_genre").agg(
            F.sum("plays").alias("plays")
        )
    num_buckets = estimate_fanout_partitions(plays.select("user_id", "track_id"))
    return sum_in_compressed_batches(
        by_genre.select("user_id", "track_genre", "plays"),
        "user_id",
        "plays",
        num_buckets,
    )


def _suffix_conflicting_columns(
    df: DataFrame,
    conflicts: set[str],
    declared_cols: set[str],
    suffix: str,
    existing_cols: set[str],
) -> DataFrame:
    def rename(name: str) -> str:
        if name.lower() in conflicts and name not in declared_cols:
            while name.lower() in existing_cols:
                name += suffix
        return name

    return df.toDF(*map(rename, df.columns)) if conflicts else df
