"""Exploratory views for analysts, whose joins and counts differ from the production KPIs.

The *matched* views count only plays with a matching song and listener. The *song-driven* views left join
the song catalogue to listeners on ``id = user_id``, where ``id`` is the catalogue entry number. Null join
keys never match in either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.conditions import present
from tunemill.functions.measures import at_least_one
from tunemill.functions.parsing import parse_date, parse_timestamp
from tunemill.functions.times import utc_day
from tunemill.operators import enrich, kpis
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.kpis import SIGNUP_DAY
from tunemill.operators.ranking import (
    daily_top_with_many_ties,
    top_k_rows,
    top_with_ties,
)
from tunemill.sources.tables import read_listening_tables, read_table, read_tables


def preview_plays(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the earliest plays in a deterministic order that is independent of file layout."""
    plays = read_table(spark, data_dir, "plays").select(*schemas.PLAY_SCHEMA)
    return top_k_rows(
        plays,
        [F.asc_nulls_last(name) for name in ("listen_time", "user_id", "track_id")],
        rows,
    )


def parse_staged_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged time strings with their parsed timestamps and UTC dates, or null if unparseable."""
    created_at = F.col("created_at")
    listen_time = F.col("listen_time")
    return read_table(spark, data_dir, "staged_plays").select(
        "batch_file",
        "user_id",
        "track_id",
        created_at,
        listen_time,
        parse_timestamp(created_at).alias("created_ts"),
        parse_date(created_at).alias("created_date"),
        parse_timestamp(listen_time).alias("listen_ts"),
        parse_date(listen_time).alias("listen_date"),
    )


def enrich_keep_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich plays, keeping the join keys from both sides so unmatched listeners and tracks can be identified."""
    return enrich.enrich_with_join_keys(*read_listening_tables(spark, data_dir))


def songs_users_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join songs to listeners on ``id = user_id``."""
    listeners, songs = read_tables(spark, data_dir, "listeners", "songs")
    return enrich.songs_with_listeners(songs, listeners)


def song_users_plays_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join songs to listeners and plays, both on ``id = user_id``."""
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    return enrich.songs_with_listeners_and_plays(songs, listeners, plays)


def daily_genre_kpis_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs for matched songs and listeners only, with pipe-delimited lists."""
    aggregates = kpis.preaggregate_tables(
        *read_listening_tables(spark, data_dir), SIGNUP_DAY, matched_only=True
    )
    return kpis.genre_kpis(
        aggregates,
        SIGNUP_DAY,
        guard_zero=False,
        separator="| ",
        song_list="top_3_songs",
    )


def kpis_by_date(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first rows of the matched measures, ordered by day and genre with nulls first."""
    aggregates = kpis.preaggregate_tables(
        *read_listening_tables(spark, data_dir), SIGNUP_DAY, matched_only=True
    )
    measures = kpis.genre_measures(aggregates, SIGNUP_DAY, guard_zero=False)
    return top_k_rows(
        measures,
        [F.asc_nulls_first("created_date"), F.asc_nulls_first("track_genre")],
        rows,
    )


def daily_genre_kpis_song_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs over the song-driven join, in which a song without plays still counts once."""
    aggregates = kpis.preaggregate_rows(
        _weighted_songs(spark, data_dir), SIGNUP_DAY, _song_driven_row_count()
    )
    return kpis.genre_kpis(
        aggregates, SIGNUP_DAY, guard_zero=False, song_list="top_3_songs"
    )


def avg_millis_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average milliseconds per user with plays, by genre and sign-up day, over the song-driven join."""
    measures = (
        _weighted_songs(spark, data_dir)
        .filter(present("track_genre", "created_at"))
        .groupBy("track_genre", F.col("created_at").alias("date"))
        .agg(
            F.sum(F.col("duration_ms") * _song_driven_row_count()).alias(
                "total_listening_time"
            ),
            F.count_distinct(F.when(present("plays"), F.col("id"))).alias(
                "unique_listeners"
            ),
        )
    )
    return measures.withColumn(
        "avg_listening_time_per_user",
        F.try_divide("total_listening_time", "unique_listeners"),
    )


def top_songs_by_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top song names per listening day by distinct track count in the song-driven join."""
    counts = _distinct_tracks_per_day(spark, data_dir, "track_name", "track_genre")
    return daily_top_with_many_ties(counts, "date", "listen_count", kpis.TOP_SONGS)


def top_genres_by_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres per listening day by distinct track count in the song-driven join."""
    counts = _distinct_tracks_per_day(spark, data_dir, "track_genre")
    return top_with_ties(counts, ["date"], "listen_count", kpis.TOP_GENRES)


def _weighted_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song-driven join with pre-aggregated ``profiles`` and ``plays`` counts to avoid row fan-out."""
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    play_counts = plays.groupBy(F.col("user_id").alias("id")).agg(
        F.count("*").alias("plays")
    )
    song_attributes = songs.select(
        "id", "track_id", "track_name", "duration_ms", "track_genre"
    )
    hot_keys = HotKeys(songs, ["id"])
    with_plays = join_dimension(song_attributes, play_counts, ["id"], hot=hot_keys)
    return enrich.songs_with_listeners(
        with_plays, enrich.listener_weights(listeners, "created_at"), hot_keys
    )


def _song_driven_row_count() -> Column:
    return at_least_one("profiles") * at_least_one("plays")


def _distinct_tracks_per_day(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    active_days = plays.select(
        F.col("user_id").alias("id"), utc_day("listen_time").alias("date")
    ).distinct()
    joined = join_dimension(
        songs.select("id", "track_id", *attributes), active_days, ["id"]
    )
    return joined.groupBy("date", *attributes).agg(
        F.count_distinct("track_id").alias("listen_count")
    )
